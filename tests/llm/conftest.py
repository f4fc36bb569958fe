"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, row int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, source) rows; it has extra columns with clashing names."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "big", "none", 7) for i, t, s in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """The sf0.001 documents and the odd ones, as (table, rows by id)."""
    return lambda name: spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
