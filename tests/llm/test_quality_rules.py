import re
from collections import Counter

import pytest

from retainwise.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_equal_a_plain_count(corpus, name):
    docs = corpus(name)
    got = sorted(tuple(r)[:7] for r in quality_rules.quality_verdicts(docs).collect())
    want = []
    for r in docs.collect():
        n, chars, symbols, lines, repeats = by_hand(r["text"])
        want.append((r["doc_id"], n, chars, symbols, lines, repeats, n < 10 or 100 * repeats > 20 * n))
    assert got == sorted(want)


def test_strict_limits_hold_only_for_hosts_that_fail_often(documents):
    good = "one two three four five six seven eight nine ten eleven twelve"
    marked = good + " ##"  # 2 symbols in 60 characters: under the strict limit
    heavy = good + " #####"  # over the strict limit, under the usual one
    bad = good + " " + "#" * 40
    rows = [(i, bad, "junk") for i in range(40)] + [(i, good, "fine") for i in range(40, 300)]
    rows += [(300, heavy, "junk"), (301, heavy, "fine"), (302, marked, "junk"), (303, good, None), (304, None, "fine"), (305, "", None)]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(documents(rows)).collect()}
    assert not any(got[i] for i in range(40)) and all(got[i] for i in range(40, 300))
    assert (got[300], got[301], got[302], got[303], got[304], got[305]) == (False, True, True, True, False, False)
    kept = quality_rules.keep_good(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, ok in got.items() if ok)


def test_empty_table(documents):
    assert quality_rules.quality_verdicts(documents([])).count() == 0
    assert quality_rules.keep_good(documents([])).count() == 0
