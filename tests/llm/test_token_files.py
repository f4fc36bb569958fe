import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retainwise.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def by_hand(rows):
    tokenizer = Tokenizer.from_file(PATH)
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def by_start(rows):
    return sorted(map(tuple, rows), key=lambda r: r[1])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_files_hold_what_the_tokenizer_gives(spark, data_dir, corpus, name):
    got = token_files.documents_token_files(spark, f"{data_dir}/{name}", PATH).collect()
    assert by_start(got) == by_hand([(r["doc_id"], r["text"]) for r in corpus(name).collect()])


def test_odd_texts(documents, tmp_path, monkeypatch):
    texts = [None, "", " ", "a b\x0bc\x1cd\x85e", "e ́x ́", "ΣΑΣ Σ", "<|endoftext|> x<|endoftext|>y", "don't 'S", "x" * 5000, "a\n\n b\r\n", "İ ſ 123 4٣", "a.'s b!?'t é., x,y;Z3:4 <|ENDOFTEXT|> A.\u0301 ».x", "<|StartOfText|>"]
    rows = [(i - 3, t, "s") for i, t in enumerate(texts)] + [(None, "none", "s"), (2, "again", "s"), (2, "again", "s")]
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    docs = documents(rows)
    for n in range(2):
        parts = token_files.write_token_files(docs, f"{tmp_path}/files{n}", PATH)
        assert by_start(token_files.read_token_files(parts).collect()) == by_hand([r[:2] for r in rows])
    assert not [x for x in os.listdir(tmp_path / "files0") if x.count(".") > 1]


def test_empty_table_and_unmounted_folder(documents, tmp_path):
    parts = token_files.write_token_files(documents([]), str(tmp_path), PATH)
    assert token_files.read_token_files(parts).count() == 0
    with pytest.raises(ValueError, match="mounted"):
        token_files.write_token_files(documents([]), "s3://bucket/x", PATH)


def test_tokenizers_that_heed_case_and_spaces_encode_whole_texts(documents, tmp_path):
    path = os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json")
    plain, other = (token_files.PieceEncoder(open(p, encoding="utf-8").read()) for p in (PATH, path))
    assert plain.cut is token_files.cut and other.cut is not token_files.cut
    texts = ["Two  Words\n", "", None, "don't", "a  b"]
    parts = token_files.write_token_files(documents([(i, t, "s") for i, t in enumerate(texts)]), f"{tmp_path}/files", path, end_id=50256)
    ids = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [50256] for t in texts]
    got = sorted(token_files.read_token_files(parts).collect())
    assert [(r["n_tokens"], r["ids_crc32"]) for r in got] == [(len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in ids]


def test_known_pieces_are_looked_up_once():
    looked_up = []

    class Piece(bytes):
        def __hash__(self):
            looked_up.append(self)
            return super().__hash__()

    with open(PATH, encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read())
    encoder.cut = lambda text: [Piece(x) for x in token_files.cut(text)]
    first = encoder.encode(["one two one"], 1)[0]
    looked_up.clear()
    assert encoder.encode(["one two one"], 1)[0].tolist() == first.tolist()
    assert looked_up == [b"one", b"two", b"one"]


def test_distinct_words_of_a_column_are_looked_up_once():
    looked_up = []

    class Piece(bytes):
        def __hash__(self):
            looked_up.append(self)
            return super().__hash__()

    with open(PATH, encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read())
    texts = ["one Two. one", "", " one\n Two. three,x"]
    ids, sizes = encoder.encode(texts, 1)
    encoder.cut = lambda text: [Piece(x) for x in token_files.cut(text)]
    got = encoder.encode_column(pa.array(texts), 1)
    assert (got[0].tolist(), got[1].tolist()) == (ids.tolist(), sizes.tolist())
    assert looked_up == [b"one", b"two", b".", b"three", b",x"]
