import hashlib
import os
from collections import Counter, defaultdict

import pytest

from retainwise.llm import token_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, ta.TOKENIZER_A), os.path.join(FOLDER, ta.TOKENIZER_B)
pytestmark = pytest.mark.skipif(not os.path.exists(PATHS[0]), reason="TOKENIZER_DIR has no tokenizers")


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PATHS[1]), decoders.ByteLevel()


def groups_by_hand(text, tokenizers, alphabet):
    """Groups of (A ids, B ids) from whole texts: cut where both tokenizers have ended at the same byte."""
    if not text:
        return []
    a, b, _ = tokenizers
    raw = (" " + text).encode()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_parts = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
        return []
    out, i, j = [], 0, 0
    while i < len(a_ids):
        ids, at, to = ([a_ids[i]], [b_ids[j]]), len(a_parts[i]), len(b_parts[j])
        i, j = i + 1, j + 1
        while at != to:
            if at < to:
                ids[0].append(a_ids[i])
                at, i = at + len(a_parts[i]), i + 1
            else:
                ids[1].append(b_ids[j])
                to, j = to + len(b_parts[j]), j + 1
        out.append(ids)
    return out


def by_hand(rows, tokenizers):
    # The characters that stand for bytes, read off the tokenizer's own encoding of each byte.
    from tokenizers import pre_tokenizers

    names = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    alphabet = {}
    for point in range(0x800):
        for c, byte in zip(names.pre_tokenize_str(chr(point))[0][0], chr(point).encode()):
            alphabet[c] = byte
    for c in ("一", "\U0001f600", "\U000e0100", "\U00100000"):
        alphabet |= dict(zip(names.pre_tokenize_str(c)[0][0], c.encode()))
    for c in (chr(x << 12) for x in range(1, 16)):
        alphabet |= dict(zip(names.pre_tokenize_str(c)[0][0], c.encode()))
    docs = [(i, groups_by_hand(text, tokenizers, alphabet)) for i, text in rows]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in docs]
    holding = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (x, _), n in holding.items():
        most[x] = max(most[x], n)
    out = []
    for (i, groups), own in zip(docs, links):
        name = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(),
            sum(n for (x, y), n in own.items() if holding[x, y] == most[x]), sum(n * holding[pair] for pair, n in own.items()),
            hashlib.sha256(name.encode()).hexdigest() if name else "",
        ))
    return sorted(out, key=str)


def compare(docs, tokenizers):
    got = ta.alignment_totals(docs, *PATHS)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == by_hand([(r["doc_id"], r["text"]) for r in docs.collect()], tokenizers)
    return rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alignment_equals_whole_texts_walked_token_by_token(corpus, tokenizers, name):
    assert compare(corpus(name), tokenizers)


def test_odd_texts(documents, tokenizers, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_BYTES", 200)
    texts = [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b\n\nc\t d", "x▁y", "it's 12 o'clock  's", "<|endoftext|> <s> </s> <0x41>", "\x00\x1f \x7f",
        "中文 \U0001f600 z 　 é", "naïve   line", "a" * 3001, "ab" * 2000 + " end", "word " * 3000, "a b", "a b",
    ]
    docs = documents([*((i, t, "s") for i, t in enumerate(texts)), (3, "same id", None), (None, "no id", "s")])
    rows = compare(docs, tokenizers)
    assert sum(r[1] == 0 for r in rows) == 3  # null, empty, and U+2581
    groups = {r["doc_id"]: r["groups"] for r in ta.token_groups(docs, *PATHS).collect()}
    assert groups[4].count("|") == 1 and groups[0] == "" and groups[18] == groups[19] != ""


def test_empty_table(documents):
    assert ta.alignment_totals(documents([]), *PATHS).count() == 0
