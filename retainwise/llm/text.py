"""Text expressions and table access that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def text_of(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ring_hash(*cols: Column) -> Column:
    """A stable hash of the columns in 0 .. 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def total(array: Column) -> Column:
    """Sum of an array of longs."""
    return F.aggregate(array, F.lit(0).cast("long"), lambda acc, x: acc + x)
