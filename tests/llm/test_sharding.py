import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retainwise.llm import sharding


def check(rows, shards, n):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == n
    assert set(slots) <= set(range(shards))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    return {(r["doc_id"], r["slot"]): r["shard"] for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_even_shards_and_sizes(corpus, name):
    docs = corpus(name)
    rows = sharding.shard_assignments(docs).collect()
    check(rows, 16, docs.count())
    raw = sorted((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in docs.collect())
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == raw
    assert sorted(map(tuple, rows)) == sorted(map(tuple, sharding.shard_assignments(docs).collect()))


def test_few_rows_repeated_ids_and_clashing_columns(documents):
    docs = documents([(1, "a", "s")] * 9 + [(2, None, None), (3, "", "s"), (None, "x", "s")])
    rows = sharding.shard(docs, shards=5)
    assert rows.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    check(rows.collect(), 5, 12)


def test_most_documents_stay_when_a_shard_is_added(documents):
    docs = documents([(i, "t", "s") for i in range(3000)])
    few, more = ({r["doc_id"]: r["shard"] for r in sharding.shard_assignments(docs, shards=n).collect()} for n in (8, 9))
    moved = sum(few[i] != more[i] for i in few)
    assert moved < 1200  # a plain hash modulo the shard count would move about 2,670


def test_empty_table(documents):
    assert sharding.shard_assignments(documents([])).count() == 0


def walk(docs, owners, shards):
    """Shard of each document by walking round the ring: `docs` has (cell, order, name), `owners` the shard of each cell and whether it stands there."""
    share = [len(docs) // shards + (s < len(docs) % shards) for s in range(shards)]
    found, going = {}, defaultdict(list)
    held = [0] * shards
    for cell, order, name in sorted(docs):
        s = owners[cell][0]
        if held[s] < share[s]:
            held[s], found[name] = held[s] + 1, s
        else:
            going[cell].append(name)
    # What room a shard has left is dealt evenly to its places.
    places = [[c for c, (own, stands) in enumerate(owners) if stands and own == s] for s in range(shards)]
    room = {}
    for s in range(shards):
        left, n = share[s] - held[s], len(places[s])
        room |= {c: left * (i + 1) // n - left * i // n for i, c in enumerate(places[s])}
    waiting: list = []
    for _ in range(2):  # the first round tells who still waits where the ring begins
        begin = list(waiting)
        for cell in range(len(owners)):
            waiting += going[cell]
            served, waiting = waiting[: room.get(cell, 0)], waiting[room.get(cell, 0) :]
            found |= dict.fromkeys(served, owners[cell][0])
    assert waiting == begin
    return found


@pytest.mark.parametrize("shards", [1, 7, 16, 300])
def test_shards_equal_a_walk_round_the_ring(spark, documents, shards):
    docs = documents([(i, "t", "s") for i in range(2000)])
    size = sharding.ring_size(shards)[0]
    hashed = docs.select(sharding.ring_cell(F.col("doc_id"), size), sharding.ring_hash(F.col("doc_id")), "doc_id").collect()
    owners = [(r["shard"], r["place"]) for r in sharding.ring_owners(spark, shards).orderBy("cell").collect()]
    assert {s for s, stands in owners if stands} == set(range(shards))
    got = {r["doc_id"]: r["shard"] for r in sharding.shard_assignments(docs, shards=shards).collect()}
    assert got == walk(list(map(tuple, hashed)), owners, shards)


@pytest.mark.parametrize("shards", [1000, 5000])
def test_many_shards_are_even(spark, shards):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'t' as text")
    check(sharding.shard_assignments(docs, shards=shards).collect(), shards, 20_000)
