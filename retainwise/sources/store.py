"""Stored stages: Parquet tables in the cluster's shared checkpoint folder.

Stages that later work reuses (the order spine, the per-anchor features, the
option table) are written once and read back. Writing cuts the lineage, so a
lost executor costs a re-read of the stored table rather than a recompute of
the whole history, and the row count of a stored table comes from its file
metadata. The folder is the one the session names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, or the context's checkpoint dir.

    With neither set, stages go to a folder in the session's SQL warehouse,
    which every executor reaches as well.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/retainwise_stages").rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of its own in the shared folder and return the stored table."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_key(location: str, params_digest: str) -> str:
    """Folder name of a decision run over `location` with one parameter set."""
    src = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{src}-{params_digest}"


class StageStore:
    """Writes and reads named stage tables under one root folder.

    `owned` says the folder was made for this run (a fresh, unique name): a
    stage written again, say after a failed attempt in the same run, then
    replaces the run's own earlier output. A store that is not owned, such as
    the folder of an earlier run opened to read its stages, never replaces
    anything: writing over an existing table there is an error.
    """

    def __init__(self, spark: SparkSession, root: str, owned: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.owned = owned

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write stage `name` from `df` and return the stored table."""
        df.write.mode("overwrite" if self.owned else "errorifexists").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame | None:
        """The stored stage, or None if it was never completely written."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None
