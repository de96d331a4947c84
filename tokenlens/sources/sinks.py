"""Writing results: new table versions, JSON reports and the shared work folder.

A table is never overwritten in place: each run writes a fresh directory and only then
is it read back, so a failed run leaves every earlier version intact.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this library's outputs, under the session's checkpoint dir.

    On a cluster `spark.checkpoint.dir` names shared storage and must be set. Only a
    local-mode session with no checkpoint dir gets a fresh local folder, set as its
    checkpoint dir; anywhere else a missing setting is an error, since executors on
    other machines could not read a folder on this one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tokenlens-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder, its lineage cut.

    Used before operators that read their input in several passes, so an input built
    by joins and dedupes is computed once, and a lost executor costs a re-read, not a
    re-run of the whole input plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A directory path no earlier run used."""
    return f"{root or work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write `df` to a directory that must not exist yet, and return the path."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Replace the JSON output at `path` (the path is this run's own)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path
