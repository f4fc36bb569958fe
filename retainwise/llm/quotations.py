"""Turn messages that quote each other into conversations without quotes.

A line's quote level is the number of `>` it begins with, up to `DEEPEST`. Neighbouring lines of
one level, up to an empty line, are a passage. Passages are normalised (case,
white space and punctuation) and hashed, alone and together with what stands at
the next deeper level, the next two, and so on. The first message that says a
passage itself, at level 0, above the same deeper levels is its origin; of the
origins with more and fewer levels in common, that with the most counts. So equal
words in different threads have different origins where the quotes tell them apart.
A message answers the origin of the passages it quotes at the lowest level, of
several the one with the most of them. The
answers form trees, whose roots name the conversations; a message's depth in its
tree orders it after what it answers.

Nulls and odd rows: a null or empty message quotes nothing and starts a
conversation. Passages that have fewer than `MIN_CHARACTERS` even with the deeper
levels link only where a single message says them. Quotes of later messages link
nothing, and a message without a time neither answers nor is answered. Rows that
repeat an id count as one message, sent at the first of their times. Lines and
texts may have any length. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainwise.llm.text import text_of
from retainwise.sources.store import stored

QUOTE = r"^[\x20>]*+"
DEEPEST = 30
MIN_CHARACTERS = 12
SPACES = " \t\n\x0b\f\r"


def line_level(line: Column) -> Column:
    return F.least(F.length(F.replace(F.regexp_extract(line, QUOTE, 0), F.lit(" "), F.lit(""))), F.lit(DEEPEST))


def with_passages(rows: DataFrame, text: Column) -> DataFrame:
    """`rows` with the passages of `text` as an array of (level, own, depth, short, hash).

    `own` is the hash of the passage alone, and `hash` that of the passage with the next `depth` deeper levels;
    `short` tells whether these have fewer than MIN_CHARACTERS.
    """
    lines = F.transform(
        F.split(text, r"\r?\n"),
        lambda x: F.struct(line_level(x).alias("level"), F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", "").alias("words")),
    )
    rows = rows.withColumn("_lines", lines)
    lines = F.col("_lines")
    begins = lambda i: F.coalesce(
        (F.get(lines, i - 1)["level"] != F.get(lines, i)["level"]) | (F.get(lines, i - 1)["words"] == ""), F.lit(True)
    )
    rows = rows.withColumn("_begins", F.filter(F.transform(lines, lambda x, i: i), begins))
    starts = F.col("_begins")

    def passage(start: Column, j: Column) -> Column:
        own = F.slice(lines, start + 1, F.coalesce(F.get(starts, j + 1), F.size(lines)) - start)
        words = F.array_join(F.transform(own, lambda x: x["words"]), "")
        return F.struct(F.get(lines, start)["level"].alias("level"), F.xxhash64(words).alias("own"), F.length(words).alias("n"))

    def whole(level: Column) -> Column:
        words = F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["words"]), "")
        return F.struct(level.alias("level"), F.xxhash64(words).alias("own"), F.length(words).alias("n"))

    levels = F.array_sort(F.array_distinct(F.transform(F.filter(lines, lambda x: x["words"] != ""), lambda x: x["level"])))
    rows = rows.withColumn("_passages", F.filter(F.transform(starts, passage), lambda x: x["n"] > 0)).withColumn("_levels", F.transform(levels, whole))

    def keys(x: Column) -> Column:
        beneath = lambda depth: F.slice(F.filter("_levels", lambda y: y["level"] > x["level"]), 1, depth)
        n = lambda depth: F.aggregate(beneath(depth), x["n"], lambda acc, y: acc + y["n"])
        key = lambda depth: F.xxhash64(x["own"], beneath(depth)["own"])
        depths = F.sequence(F.lit(0), F.size(F.filter("_levels", lambda y: y["level"] > x["level"])))
        return F.transform(depths, lambda depth: F.struct(
            x["level"].alias("level"), x["own"].alias("own"), depth.alias("depth"), (n(depth) < MIN_CHARACTERS).alias("short"), key(depth).alias("hash")
        ))

    return rows.withColumn("passages", F.flatten(F.transform("_passages", keys))).drop("_lines", "_begins", "_passages", "_levels")


def own_text(text: Column) -> Column:
    """The text without its quoted lines and the white space around it."""
    lines = F.filter(F.split(text, r"\r?\n"), lambda x: line_level(x) == 0)
    return F.btrim(F.array_join(lines, "\n"), F.lit(SPACES))


def answers(messages: DataFrame) -> DataFrame:
    """(id, parent) of the messages that quote an earlier one; `messages` has id, time and passages."""
    said = messages.select("id", "time", F.explode("passages").alias("passage")).select("id", "time", "passage.*")
    origins = said.where("level = 0 and time is not null").groupBy("hash", "short")
    origins = origins.agg(F.min(F.struct("time", "id")).alias("origin"), F.max("id").alias("last"), F.min("id").alias("first"))
    origins = origins.where("not short or first = last").select("hash", "origin")
    quoted = said.where("level > 0").drop("short").distinct().join(origins, "hash")
    quoted = quoted.where((F.col("origin.time") < F.col("time")) & (F.col("origin.id") != F.col("id")))
    nearest = quoted.groupBy("id", "level", "own").agg(F.min(F.struct(-F.col("depth"), "origin"))["origin"].alias("origin"), F.min("time").alias("time"))
    found = nearest.groupBy("id", "origin").agg(F.min("level").alias("level"), F.count("*").alias("n"), F.min("time").alias("time"))
    best = found.groupBy("id").agg(F.min(F.struct("level", -F.col("n"), "origin"))["origin"].alias("origin"), F.min("time").alias("time"))
    links = best.select("id", "time", F.col("origin.id").alias("parent"), F.col("origin.time").alias("parent_time"))
    # Ids that repeat with other times count from their first, so that answers never lead in a circle.
    repeated = messages.groupBy("id").agg(F.min("time").alias("first"), F.max("time").alias("last")).where("first <> last")
    repeated = stored(repeated.select("id", "first"), "repeated_ids")
    links = links.join(repeated, "id", "left").withColumn("time", F.coalesce("first", "time")).drop("first")
    links = links.join(repeated.withColumnRenamed("id", "parent"), "parent", "left").withColumn("parent_time", F.coalesce("first", "parent_time"))
    return stored(links.where("parent_time < time").select("id", "parent"), "answers")


def threads(links: DataFrame) -> DataFrame:
    """(id, parent, root, depth) of the answers; every round doubles the steps that `root` lies ahead."""
    ahead = stored(links.select("id", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth")), "threads")
    while True:
        on = ahead.select(F.col("id").alias("root"), F.col("root").alias("next_root"), F.col("depth").alias("more"))
        far = ahead.join(on, "root", "left")
        if far.where("more is not null").isEmpty():
            return ahead
        depth = F.col("depth") + F.coalesce("more", F.lit(0))
        ahead = stored(far.select("id", "parent", F.coalesce("next_root", "root").alias("root"), depth.alias("depth")), "threads")


def conversations(messages: DataFrame, id_col: str = "message_id", time_col: str = "sent_at", text_col: str = "text") -> DataFrame:
    """Per message: its id, conversation_id, parent_id, depth and `text` without quotes.

    Within a conversation, (depth, `time_col`) puts every message after the one it answers.
    """
    rows = messages.select(F.col(id_col).alias("id"), F.col(time_col).alias("time"), text_of(F.col(text_col)).alias("text"))
    parsed = stored(with_passages(rows, F.col("text")).drop("text"), "passages")
    links = threads(answers(parsed)).withColumnRenamed("id", "of")
    rows = rows.join(links, F.col("id") == F.col("of"), "left")
    return rows.select(
        F.col("id").alias(id_col), F.coalesce("root", "id").alias("conversation_id"), F.col("parent").alias("parent_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), F.col("time").alias(time_col), own_text(F.col("text")).alias("text"),
    )
