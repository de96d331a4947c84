"""Reading the chain tables and the stored transfers table with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tokenlens.schemas import TABLES, TRANSFERS


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared ones."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Compare the file footer's schema with the declared one before any row is read."""
    found = spark.read.parquet(path).schema
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(f"{path}: found {_shape(found)}, declared {_shape(declared)}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, check: bool = False) -> DataFrame:
    """Scan a Parquet table with its declared schema (never inferred)."""
    if check:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the chain tables in a folder holding `<name>.parquet` files."""
    return read_table(spark, table_path(tables_dir, name), TABLES[name])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_transfers(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """The stored transfers table; an empty table of the same schema when absent and allowed.

    The schema is checked against the footer first, so a file with other columns or
    types fails instead of being coerced.
    """
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], TRANSFERS)
        raise FileNotFoundError(path)
    return read_table(spark, path, TRANSFERS, check=True)


class ChainTables:
    """The chain tables of one folder, each read lazily with its declared schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    @property
    def logs(self) -> DataFrame:
        return read_named(self.spark, self.dir, "tx_logs")

    @property
    def txns(self) -> DataFrame:
        return read_named(self.spark, self.dir, "chain_txns")

    @property
    def blocks(self) -> DataFrame:
        return read_named(self.spark, self.dir, "chain_blocks")

    @property
    def stored(self) -> DataFrame:
        return read_transfers(self.spark, self.path("stored_transfers"))

    @property
    def staff_pay(self) -> DataFrame:
        return read_named(self.spark, self.dir, "staff_pay")

    @property
    def fill_requests(self) -> DataFrame:
        return read_named(self.spark, self.dir, "fill_requests")

    @property
    def seen_blocks(self) -> DataFrame:
        return read_named(self.spark, self.dir, "seen_blocks")

    @property
    def live_logs(self) -> DataFrame:
        return read_named(self.spark, self.dir, "live_logs")
