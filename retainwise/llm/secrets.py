"""Find secrets in texts: by pattern, and by a battery of randomness tests.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
Beyond them, every long run of key characters is a candidate. Its encoding
(decimal, hexadecimal or base 64) is inferred from its characters, and three
tests ask whether the characters could be random draws from that encoding:
chi-squared uniformity, the number of runs above and below the middle of the
alphabet, and the serial correlation of neighbours. The smallest of the three
probabilities, corrected for being the smallest, is the candidate's own.

Random strings spread evenly over that probability, ordinary words crowd near
zero. So per encoding and length class the share of ordinary strings above any
cut can be estimated from the histogram of all candidates, and the cut is the
lowest one that keeps this share within `max_false`. Few candidates tell little,
so each class's estimate leans on that of its encoding over all lengths, by as
much as `WEIGHT` candidates count, and that one on the rule that the upper half
is random. For the lower half, `DOUBT` ordinary strings count against a cut.

Nulls and odd rows: a null or empty text has no spans; repeated rows are searched
each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm.text import table, text_of, total
from retainwise.sources.store import stored

#: Per kind: the pattern, the group that is measured, and its least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "random")

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
HEX_DIGITS = "0123456789abcdef"
BINS = 100
WEIGHT = 100
DOUBT = 5
SPANS = "array<struct<start:int,end:int,kind:int,found:string>>"


def spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches, not overlapping, as (start, end, kind, found) in code points.

    Texts between matches and the matches themselves alternate, so their lengths
    add up to the positions. Matches whose group is shorter than `least` are dropped.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(between.alias("between"), found.alias("found"), measured.alias("measured"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["between"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["found"].alias("found"))
        kept = F.when(F.length(x["measured"]) >= least, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(acc["spans"], kept).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, begin, step, lambda acc: acc["spans"])).otherwise(F.array().cast(SPANS))


def upper_tail(z: Column) -> Column:
    """Probability of a standard normal value above z, to about four decimals."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def with_codes(candidate: Column) -> Column:
    """A candidate's place, the base of its encoding and its characters as numbers below that base."""
    token = F.translate(candidate["found"], "-_", "+/")
    base = F.when(token.rlike("^[0-9]+$"), 10).when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).otherwise(64)
    digits = F.when(base == 64, ALPHABET).otherwise(HEX_DIGITS)
    characters = F.split(F.when(base == 64, token).otherwise(F.lower(token)), "")
    codes = F.transform(characters, lambda c: F.position(c, digits) - 1)
    return F.struct(candidate["start"].alias("start"), candidate["end"].alias("end"), base.alias("base"), codes.alias("codes"))


def with_statistics(x: Column) -> Column:
    """The figures of the three tests."""
    codes, middle = x["codes"], (x["base"] - 1) / 2
    times = lambda a: F.size(F.filter(codes, lambda b: b == a)).cast("long")
    neighbours = lambda f: F.transform(F.slice(codes, 2, F.size(codes)), lambda b, i: f(F.get(codes, i), b))
    changes = neighbours(lambda a, b: ((a > middle) != (b > middle)).cast("long"))
    products = neighbours(lambda a, b: (a - middle) * (b - middle))
    return F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["base"].alias("base"),
        F.size(codes).alias("n"),
        total(F.transform(F.array_distinct(codes), lambda a: times(a) * times(a))).alias("squares"),
        total(changes).alias("changes"),
        F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p).alias("products"),
    )


def with_probability(x: Column) -> Column:
    """A candidate's place, its class (encoding and length) and the bin of its randomness probability."""
    n, base = x["n"], x["base"]
    # Chi-squared by the cube root that is close to normal; runs and serial correlation by their own variances.
    free = 2 / (9 * (base - 1))
    uneven = (F.pow((base * x["squares"] / n - n) / (base - 1), F.lit(1 / 3)) - (1 - free)) / F.sqrt(free)
    runs = F.abs(2 * x["changes"] - (n - 1)) / F.sqrt(n - 1)
    serial = F.abs(x["products"]) * 12 / (base * base - 1) / F.sqrt(n - 1)
    least = F.least(upper_tail(uneven), 2 * upper_tail(runs), 2 * upper_tail(serial), F.lit(1.0))
    bin_ = F.floor((1 - F.pow(1 - least, F.lit(3))) * BINS)
    return F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        (base * 100 + F.floor(F.log2(n))).cast("int").alias("class"), F.least(bin_, F.lit(BINS - 1)).cast("int").alias("bin"),
    )


def ordinary_shares(counts: list[int], more: list[tuple[int, float]]) -> list[float]:
    """Per bin, the share of ordinary strings among the candidates from it on and `more`, given as (number, share)."""
    # Hardly any ordinary string lies in the upper half, where half of the random ones are.
    random = min(sum(counts), 2 * sum(counts[BINS // 2 :]))
    above = [*accumulate(reversed(counts))][::-1]
    ordinary = [max(0, n - random * (1 - b / BINS)) for b, n in enumerate(above)]
    return [(x + m * share) / (n + m) for x, n, (m, share) in zip(ordinary, above, more)]


def cuts(candidates: DataFrame, max_false: float) -> dict[int, int]:
    """Per class of candidates, the lowest bin from which on at most `max_false` are ordinary strings.

    There are three encodings and a length class per power of two, so this is a small table.
    """
    by_class: dict[int, list[int]] = {}
    by_base: dict[int, list[int]] = {}
    for row in candidates.groupBy("class", "bin").agg(F.count("*").alias("n")).collect():
        for counts, key in ((by_class, row["class"]), (by_base, row["class"] // 100)):
            counts.setdefault(key, [0] * BINS)[row["bin"]] += row["n"]
    halves = [(DOUBT, 1.0) if b < BINS // 2 else (WEIGHT, 0.0) for b in range(BINS)]
    expected = {base: [(WEIGHT, share) for share in ordinary_shares(counts, halves)] for base, counts in by_base.items()}
    shares = {key: ordinary_shares(counts, expected[key // 100]) for key, counts in by_class.items()}
    return {key: next((b for b, share in enumerate(x) if share <= max_false), BINS) for key, x in shares.items()}


def found_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_false: float = 0.05) -> DataFrame:
    """Per document: its id and `spans`, an array of (start, end, kind) in order; kind is an index into KINDS."""
    text = text_of(F.col(text_col))
    by_pattern = [spans(F.col("text"), *(p[0], i, p[1], p[2])) for i, p in enumerate(PATTERNS.values())]
    bare = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", F.transform(F.concat(*by_pattern), bare).alias("base"), spans(F.col("text"), CANDIDATE, len(PATTERNS)).alias("long"))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    tests = F.filter("long", apart)
    for step in (with_codes, with_statistics, with_probability):
        tests = F.transform(tests, step)
    rows = stored(rows.select("id", "base", tests.alias("tests")), "secret_candidates")
    limits = cuts(rows.select(F.explode("tests").alias("x")).select("x.*"), max_false)
    lowest = F.create_map(*[F.lit(v) for pair in ({0: 0} | limits).items() for v in pair])
    secret = F.filter("tests", lambda x: x["bin"] >= F.coalesce(F.try_element_at(lowest, x["class"]), F.lit(BINS)))
    more = F.transform(secret, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(len(PATTERNS)).alias("kind")))
    in_order = F.array_sort(F.transform(F.concat("base", more), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))
    return rows.select(F.col("id").alias(id_col), F.transform(in_order, bare).alias("spans"))


def written(spans_: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans_, lambda x: F.concat_ws(":", F.get(kind, x["kind"]), x["start"], x["end"])), ",")


def documents_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    rows = found_secrets(table(spark, location, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")
    by_pattern = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    return rows.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(PATTERNS)],
        F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
