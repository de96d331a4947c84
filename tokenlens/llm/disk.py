"""Intermediate tables of a long job, and giving their disk space back between its steps."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from tokenlens.sources.sinks import new_location, write_version


def drop_spent_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier steps that nothing refers to any more.

    Spark does so when a garbage collection on the driver finds them unused, which may otherwise
    take until the job's end. Results that still need a shuffle keep it.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class StepTable:
    """The rows of one step as a Parquet table in the shared folder, which is smaller than a checkpoint.

    `rows` reads the table, and `drop` deletes it once no later step needs it.
    """

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self._path = write_version(rows, new_location(self.spark, "steps"))
        self.rows = self.spark.read.schema(rows.schema).parquet(self._path)
        drop_spent_shuffles(self.spark)

    def drop(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
