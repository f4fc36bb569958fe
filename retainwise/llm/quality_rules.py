"""Quality rules for documents, sharpened by what is known of each document's host.

Every document is counted once: words, characters in words, symbols, repeated
lines and words in repeated five-word windows. Two base rules reject a document
by its own counts alone. Beyond them, rule failures are summed by host (the
document's source) and each host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to them, so a host with few documents isn't
judged by chance. Where the shrunken rate of a rule passes `max_host_rate`, the
host is held to that rule's strict limit. Documents that break no strict limit
are kept, whatever their host.

Nulls and odd rows: a null text has no words and fails the length rule;
documents without a source form one host; repeated rows count and are judged
each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm.text import WORD, table, text_of, total
from retainwise.sources.store import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Per rule: a document's percentage, the usual limit that host rates count, and the strict limit.
HOST_RULES = {
    "repeats": ("100 * n_repeat_words / greatest(n_words, 1)", MAX_REPEAT_PERCENT, 10),
    "symbols": ("100 * n_symbols / greatest(word_chars, 1)", 10, 5),
    "lines": ("100 * n_dup_lines / greatest(n_lines, 1)", 30, 15),
}


def counted(rows: DataFrame, text: Column) -> DataFrame:
    """`rows` with the counts of `text` (and n_lines) added as long columns."""
    text = text_of(text)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    rows = rows.withColumns(
        {
            "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            "_lines": lines,
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        }
    )
    words = F.col("_words")
    rows = rows.withColumns(
        {
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_words": F.size(words).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_word_hashes": F.transform(words, lambda w: F.xxhash64(w)),
        }
    )
    singles = F.col("_word_hashes")
    window = lambda h, i: F.xxhash64(h, *[F.get(singles, i + k) for k in range(1, WINDOW)])
    starts = F.slice(singles, 1, F.greatest(F.size(singles) - WINDOW + 1, F.lit(0)))
    rows = rows.withColumn("_hashes", F.transform(starts, window))
    # Most texts repeat no window, which a hash set tells; only the others sort theirs.
    hashes = F.col("_hashes")
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    rows = rows.withColumn(
        "_sorted",
        F.when(repeats, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    ordered = F.col("_sorted")
    same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
    found = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
    rows = rows.withColumn("_starts", F.sort_array(F.transform(found, lambda x: x["i"])))
    starts = F.col("_starts")
    covered = F.transform(
        starts, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - x, F.lit(WINDOW))).cast("long")
    )
    rows = rows.withColumn("n_repeat_words", F.coalesce(total(covered), F.lit(0).cast("long")))
    return rows.drop("_words", "_lines", "_word_hashes", "_hashes", "_sorted", "_starts")


def host_rates(counts: DataFrame) -> DataFrame:
    """Per host: documents and, per rule, the failure rate shrunk by a beta prior fitted to all hosts."""
    fails = {name: F.expr(f"{share} > {limit}") for name, (share, limit, _) in HOST_RULES.items()}
    hosts = counts.groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(fail.cast("long")).alias(name) for name, fail in fails.items()]
    )
    hosts = stored(hosts, "host_failures")
    moments = hosts.agg(
        *[F.coalesce(F.sum(name) / F.sum("n"), F.lit(0.0)).alias(f"{name}_mean") for name in HOST_RULES],
        *[F.coalesce(F.var_pop(F.col(name) / F.col("n")), F.lit(0.0)).alias(f"{name}_var") for name in HOST_RULES],
    ).first()
    shrunk = []
    for name in HOST_RULES:
        mean, var = moments[f"{name}_mean"], moments[f"{name}_var"]
        # Matching the moments of a beta distribution; equal hosts would give an endless weight.
        weight = min(max(mean * (1 - mean) / max(var, 1e-9) - 1, 1.0), 1000.0)
        shrunk.append(((F.col(name) + mean * weight) / (F.col("n") + weight)).alias(f"{name}_rate"))
    return hosts.select("host", *shrunk)


def judged(counts: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """`counts` (host and COUNTS per row) with base_failed and kept."""
    strict = host_rates(counts).select(
        F.col("host").alias("of_host"), *[(F.col(f"{name}_rate") > max_host_rate).alias(f"strict_{name}") for name in HOST_RULES]
    )
    strict = stored(strict, "host_verdicts")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    broken = F.lit(False)
    for name, (share, _, limit) in HOST_RULES.items():
        broken = broken | (F.col(f"strict_{name}") & F.expr(f"{share} > {limit}"))
    rows = counts.join(strict, F.col("host").eqNullSafe(F.col("of_host")), "left")
    rows = rows.withColumn("base_failed", base_failed)
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(broken, F.lit(False)))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per document: its id, COUNTS, base_failed and kept. Other columns of `docs` are not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    counts = stored(counted(rows, F.col("text")).drop("text"), "quality_counts")
    return judged(counts).select(F.col("id").alias(id_col), *COUNTS, "base_failed", "kept")


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns.

    Only keys of the rejected rows are joined back. A row's key is a hash of its
    text and host, which decide its verdict.
    """
    key = F.xxhash64(F.col(text_col).isNull(), F.col(text_col), F.col(host_col).isNull(), F.col(host_col))
    rows = docs.select(key.alias("key"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    counts = stored(counted(rows, F.col("text")).drop("text"), "quality_counts")
    rejected = stored(judged(counts).where(~F.col("kept")).select("key").distinct(), "quality_rejected")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(rejected, "key", "left_anti").select("row.*")


def documents_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(table(spark, location, "documents"))
