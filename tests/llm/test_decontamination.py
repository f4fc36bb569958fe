import re

import pytest

from retainwise.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        item_words = words(passage)
        size = min(13, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            window = item_words[i : i + size]
            for j in range(len(own) - size + 1):
                if own[j] == window[0] and own[j : j + size] == window:
                    hit.update(range(j, j + size))
                    found |= set() if item is None else {str(item)}
    return len(own), len(hit), sorted(found)


def compare(docs, benchmark):
    items = [(r["item_id"], r["text"]) for r in benchmark.collect()]
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in decontamination.benchmark_hits(docs, benchmark).collect())
    assert got == sorted((r["doc_id"], *by_hand(r["text"], items)) for r in docs.collect())
    return got


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hits_equal_a_plain_search(spark, data_dir, name):
    got = compare(spark.read.parquet(f"{data_dir}/{name}/documents.parquet"), spark.read.parquet(f"{data_dir}/{name}/benchmark.parquet"))
    assert any(n for _, _, n, _ in got)


def test_short_nested_and_repeated_items(spark, documents, monkeypatch):
    texts = ["a b c a b c a b", "x", "", None, "b c d", "B-C, d!e", "a b " * 30, "é ü a", "c a b c", "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"]
    items = [(1, "b c"), (2, "a b c a"), (3, "é ü"), (4, ""), (5, None), (6, "a b " * 9), (6, "d e"), (7, " ".join(texts[-1].split()[:13])), (8, "b c"), (None, "d e"), (None, "x")]
    docs = documents([(i, t, "s") for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    compare(docs, benchmark)
    compare(docs, benchmark.where("item_id > 5"))
    compare(docs, spark.createDataFrame([(1, "x"), (2, "a")], "item_id int, text string"))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20)
    monkeypatch.setattr(decontamination, "RUN_WORDS", 50)
    compare(docs, benchmark)


def test_contaminated_rows_go_and_long_passages_are_cut(spark, documents):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda my ny xi"
    filler = "word " * 400
    rows = [(1, item, "s"), (2, f"é {filler}{item} end", "s"), (3, filler, "s"), (4, None, None)]
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    kept = decontamination.decontaminated(documents(rows), benchmark)
    assert kept.columns == documents(rows).columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {i: t for i, t, _ in rows[1:]}
    cut = {r["doc_id"]: r["text"] for r in decontamination.decontaminated(documents(rows), benchmark, max_span=5).collect()}
    assert cut == {2: f"é {filler} end", 3: filler, 4: None}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.benchmark_hits(documents([]), none).count() == 0
    assert decontamination.decontaminated(documents([(1, "a b", "s")]), none).count() == 1
