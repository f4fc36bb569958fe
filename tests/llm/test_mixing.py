from collections import defaultdict

import pytest

from retainwise.llm import mixing


def by_hand(sizes, weights=(5, 2, 1), most=3):
    """Targets by capping and sharing again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_targets_and_sums(corpus, name):
    docs = corpus(name)
    rows = mixing.mixed_sizes(docs).collect()
    of = {}
    sizes = defaultdict(int)
    by_id = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, biggest = defaultdict(int), defaultdict(int)
    for r in rows:
        s = by_id[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        biggest[s] = max(biggest[s], r["size"])
        assert r["taken"] <= 3 * r["size"]
        of[s] = r["target"]
    want = by_hand(sizes)
    assert of == pytest.approx(want)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= biggest[s]


def test_a_full_source_passes_its_excess_on(documents):
    rows = [(1, "a b", "a"), *[(i, "x y z", "b") for i in range(2, 60)], *[(i, "x y z", None) for i in range(60, 99)]]
    got = mixing.mixed_sizes(documents(rows + [(99, None, "a"), (100, "", "c")])).collect()
    assert {r["doc_id"]: r["taken"] for r in got}[1] == 6
    assert sum(r["taken"] for r in got) == pytest.approx(sum(r["size"] for r in got), abs=6)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed_sizes(documents(rows + [(99, None, "a"), (100, "", "c")])).collect()))


def test_mix_repeats_rows_and_keeps_columns(documents):
    docs = documents([(i, "w " * (i % 7), "s%d" % (i % 3)) for i in range(200)] + [(7, "w", "s1")] * 3)
    want = sum(r["taken"] for r in mixing.mixed_sizes(docs).collect())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum((r["text"] or "").count("w") for r in mixed.collect()) == want


def test_empty_table(documents):
    assert mixing.mixed_sizes(documents([])).count() == 0
    assert mixing.mix(documents([])).count() == 0
