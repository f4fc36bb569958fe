"""Judge URLs by written rules, and by path templates that learn from them.

A rule names a host with its subdomains and the start of a path; the longest
that fits a URL decides. All other URLs are judged by templates. Each host has a
tree of path segments in which numbers and rare segments are wildcards. Its last
level holds all that is left of a longer path, so every segment counts. Branches
whose judged URLs are blocked at rates that don't differ significantly become
one. A template's share of blocked URLs is smoothed towards that of the same
template on all hosts, and this towards the overall share; a template is
rejected when the smoothed share reaches `min_purity`.

Nulls and odd rows: URLs that are null or lack `://` have an empty host and path,
which form a template of their own; repeated rows count and are judged each on
their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm.text import table
from retainwise.sources.store import stored

#: Host and path of each rule, and whether it blocks.
RULES = {
    "com/": False,
    "example.com/en/": True,
    "www.example.com/en/": False,
    "net/es/": True,
    "net/fr/": True,
}

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Levels of the template tree with one segment each; the level below has the rest of the path.
DEPTH = 4
MIN_PAGES = 5
PRIOR_WEIGHT = 5.0

#: Squared z-value of the two-proportion test at the 5% level.
DIFFERENT = 3.84


def host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, URL, 2)


def rule_of(rules: Mapping[str, bool]) -> Column:
    """The longest rule that fits the columns host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, rule).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The segments of a path, with a wildcard for each that has a digit."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def starred(template: Column, level: int) -> Column:
    """The template with a wildcard at one level."""
    return F.transform(template, lambda s, i: F.when(i == level, "*").otherwise(s))


def with_sums(shapes: DataFrame, *keys: str) -> DataFrame:
    """`shapes` with the sums of its counts over all rows of the same keys."""
    sums = shapes.groupBy(*keys).agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "judged", "blocked")])
    return shapes.join(sums, list(keys))


def with_first_templates(shapes: DataFrame) -> DataFrame:
    """`shapes` with a template of at most one level more than DEPTH.

    In the rest of a long path, segments that few pages of the host have at their place are wildcards.
    """
    rest = F.slice("shape", DEPTH + 1, F.size("shape"))
    parts = shapes.where(F.size("shape") > DEPTH).select("*", F.posexplode(rest).alias("place", "segment"))
    parts = with_sums(parts, "host", "place", "segment")
    kept = F.when(F.col("all_pages") >= MIN_PAGES, F.col("segment")).otherwise("*")
    ends = parts.groupBy("host", "shape").agg(F.sort_array(F.collect_list(F.struct("place", kept.alias("segment")))).alias("rest"))
    ends = ends.select("host", "shape", F.array_join("rest.segment", "/").alias("rest"))
    long = F.array_append(F.slice("shape", 1, DEPTH), F.col("rest"))
    template = F.when(F.col("rest").isNotNull(), long).otherwise(F.col("shape"))
    return shapes.join(ends, ["host", "shape"], "left").withColumn("template", template).drop("rest")


def templates(shapes: DataFrame) -> DataFrame:
    """The template of each (host, shape); `shapes` counts its pages, judged pages and blocked pages."""
    shapes = with_first_templates(shapes)
    for level in range(DEPTH + 1):  # from the root: segments that few pages of their branch have
        shapes = with_sums(shapes.withColumn("branch", F.slice("template", 1, level + 1)), "host", "branch")
        rare = (F.col("all_pages") < MIN_PAGES) & (F.size("template") > level)
        shapes = shapes.withColumn("template", F.when(rare, starred(F.col("template"), level)).otherwise(F.col("template")))
        shapes = shapes.select("host", "shape", "template", "pages", "judged", "blocked")
    shapes = stored(shapes, "url_templates")
    for level in reversed(range(DEPTH + 1)):  # from the leaves: branches that are blocked at like rates
        own = with_sums(shapes, "host", "template").select(
            *shapes.columns, F.col("all_judged").alias("own_judged"), F.col("all_blocked").alias("own_blocked")
        )
        own = with_sums(own.withColumn("siblings", starred(F.col("template"), level)), "host", "siblings")
        n, k = F.col("own_judged"), F.col("own_blocked")
        others, blocked = F.col("all_judged") - n, F.col("all_blocked") - k
        share = F.col("all_blocked") / F.greatest("all_judged", F.lit(1))
        apart = F.pow(k * others - blocked * n, F.lit(2)) / F.greatest(n * others, F.lit(1))
        alike = (n > 0) & (others > 0) & (apart <= DIFFERENT * share * (1 - share) * F.col("all_judged"))
        shapes = own.withColumn("template", F.when(alike, F.col("siblings")).otherwise(F.col("template"))).select(*shapes.columns)
        shapes = stored(shapes, "url_templates")
    return shapes


def rejected_shapes(shapes: DataFrame, min_purity: float) -> DataFrame:
    """(host, shape, rejected) by the smoothed share of blocked pages."""
    overall = shapes.agg(F.sum("judged"), F.sum("blocked")).first()
    prior = (overall[1] or 0) / max(overall[0] or 0, 1)
    shapes = with_sums(templates(shapes), "template").withColumn(
        "prior", (F.col("all_blocked") + PRIOR_WEIGHT * prior) / (F.col("all_judged") + PRIOR_WEIGHT)
    )
    shapes = with_sums(shapes.drop("all_pages", "all_judged", "all_blocked"), "host", "template")
    share = (F.col("all_blocked") + PRIOR_WEIGHT * F.col("prior")) / (F.col("all_judged") + PRIOR_WEIGHT)
    return stored(shapes.select("host", "shape", (share >= min_purity).alias("rejected")), "url_verdicts")


def judged_urls(
    pages: DataFrame, rules: Mapping[str, bool] = RULES, id_col: str = "page_id", url_col: str = "url", min_purity: float = 0.8
) -> DataFrame:
    """Per page: its id, host, path, rule and verdict (allow or block)."""
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("rule", rule_of(rules))
    blocking = [rule for rule, blocks in rules.items() if blocks]
    rows = rows.withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking)))
    rows = stored(rows.withColumn("shape", path_shape(F.col("path"))), "page_urls")
    shapes = rows.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("judged"), F.count_if("blocked").alias("blocked")
    )
    rejected = rejected_shapes(stored(shapes, "url_shapes"), min_purity)
    blocked = F.coalesce("blocked", "rejected")
    return rows.join(rejected, ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict")
    )


def pages_urls(spark: SparkSession, location: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judged_urls(table(spark, location, "pages"))
