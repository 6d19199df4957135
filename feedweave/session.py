"""Spark session and shared working-folder helpers.

Jobs never build their own session when one is handed to them; `build_session`
is only a convenience for command-line runs and tests.  Everything a job writes
as intermediate state (checkpoints, stream checkpoints, stream sinks) goes under
the cluster's shared checkpoint folder, read from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app: str = "feedweave",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs compare zone-less timestamps, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder).  When
    neither is set, a local session uses a folder under the warehouse directory; on a
    cluster that folder may not be shared, so an error is raised instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_feedweave_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + "/rdd")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared working folder."""
    return f"{work_dir(spark)}/feedweave/{job}-{uuid.uuid4().hex[:12]}"


def read_back(path: str, like: DataFrame) -> DataFrame:
    """The table written at `path`, with the columns and types of the rows it was made from."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the reliable checkpoint folder and return it.

    Iterative jobs call this every few rounds so that plans and lineage stay
    short and a lost executor recomputes from the checkpoint, not from round 0.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder and return what is read back.

    A checkpoint also keeps the optimizer's notes on its columns, which double with each
    of many nested rounds until planning takes all the time.  A stored table starts anew.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return read_back(path, df)
