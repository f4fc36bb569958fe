import base64
import random
import re

import pytest
from hashlib import sha256

from retainwise.llm import secrets

#: The same patterns for Python, with their measured group and least length.
RULES = [
    (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 6),
    (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    (re.compile("[0-9a-f]+"), 0, 24),
]


def by_hand(text):
    return sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(RULES) for m in p.finditer(text or "") if len(m[g]) >= least)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_pattern_spans_equal_a_plain_search(corpus, name):
    docs = corpus(name)
    got = sorted((r["doc_id"], [(x["start"], x["kind"], x["end"]) for x in r["spans"] if x["kind"] < 3]) for r in secrets.found_secrets(docs).collect())
    assert got == sorted((r["doc_id"], by_hand(r["text"])) for r in docs.collect())


def test_odd_texts_and_dropped_matches(documents):
    # The credentials here are made up for the test.
    texts = [
        None, "", "secret = token:abcdefgh", "é𝄞 password='hunter2222' x", "AKIA" + "A" * 16 + " AKIAAKIA", "SECRET=" + "f" * 30,
        "api_key: x9x9x9\npasswd:\x20\x20'abcdef'", "f" * 23, "token=abc.def=g", "ſecret=abcdefg",
    ]
    rows = secrets.found_secrets(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()
    got = {r["doc_id"]: [(x["start"], x["kind"], x["end"]) for x in r["spans"] if x["kind"] < 3] for r in rows}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def test_random_strings_are_found_and_words_left_alone(documents):
    # Made-up keys from a seeded generator, held against long words and orderly strings.
    draw = random.Random(5)
    keys = [base64.b64encode(draw.randbytes(30)).decode() for _ in range(200)]
    words = ["".join(draw.choice(["ver", "antwor", "tung", "schaft", "lich", "keit", "ge"]) for _ in range(8)) for _ in range(400)]
    orderly = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789012345678901234567890", "ab" * 20]
    texts = [f"see {x} here" for x in keys + words + orderly]
    rows = {r["doc_id"]: r["spans"] for r in secrets.found_secrets(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert sum(bool(rows[i]) for i in range(200)) >= 170
    assert sum(bool(rows[i]) for i in range(200, len(texts))) <= 12


def test_a_random_string_of_a_rare_length_is_found(documents):
    # Made-up keys from a seeded generator: one long key alone, and one of each of several lengths among words.
    draw = random.Random(8)
    key = lambda n: base64.b64encode(draw.randbytes(n)).decode().rstrip("=")
    words = ["".join(draw.choice(["ver", "antwor", "tung", "schaft", "lich", "keit", "ge"]) for _ in range(8)) for _ in range(400)]
    found = lambda texts: [bool(r["spans"]) for r in sorted(secrets.found_secrets(documents([(i, t, "s") for i, t in enumerate(texts)])).collect(), key=lambda r: r["doc_id"])]
    common, rare = [key(30) for _ in range(200)], [key(n) for n in (60, 120, 240, 480, 1125, 2400) for _ in range(3)]
    got = found(rare + common + words)
    assert sum(got[: len(rare)]) >= 14
    assert sum(got[len(rare) + len(common) :]) <= 12
    assert any(found([x])[0] for x in rare[-6:])


def test_written_form_and_empty_table(documents, spark, data_dir):
    rows = secrets.documents_secrets(spark, f"{data_dir}/sf0.001").collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    for r in rows:
        base = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in by_hand(texts[r["doc_id"]]))
        assert r["base_sha256"] == sha256(base.encode()).hexdigest()
    assert secrets.found_secrets(documents([])).count() == 0
