"""Stored tables that grow by one folder per batch.

Every batch writes ``batch=<number>`` folders of its own, so a batch that is run
again replaces exactly what it wrote before, and a stop never harms what other
batches stored. Tables of results per team are read as each team's newest batch.
State lives under the shared folder the cluster names in ``spark.checkpoint.dir``;
nothing is written to a machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Layout version of stored state; a change starts new state folders.
STATE_FORMAT = "5"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when it is not set: results that must survive a lost executor or a
    restart cannot live in a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored results")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job's stored state over one input, under the checkpoint root."""
    tag = hashlib.sha1(f"{STATE_FORMAT}:{source}".encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/shiftmetrics/{job}/{tag}"


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None when it has not been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store rows as one batch of a table, in place of an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def write_team_results(results: DataFrame, teams: DataFrame, path: str, batch: int) -> None:
    """Store ``results`` as all that the listed teams have from this batch on.

    Each listed team also gets one row that only names it, so that a team left
    without results loses its old ones. Other teams keep theirs.
    """
    named = teams.select("team_id", F.lit(False).alias("is_result")).distinct()
    write_batch(results.withColumn("is_result", F.lit(True)).unionByName(named, allowMissingColumns=True),
                path, batch)


def newest_team_results(stored: DataFrame) -> DataFrame:
    """The results of each team's newest batch, from a table written by ``write_team_results``."""
    newest = stored.groupBy("team_id").agg(F.max("batch").alias("batch"))
    return (stored.where("is_result").join(newest, ["team_id", "batch"], "left_semi")
            .drop("is_result", "batch"))
