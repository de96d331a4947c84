"""A table of the transfers that stand now, kept from a node's live log feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlens.operators.reorgs import LIVE_KEY, newest_state, standing_transfers
from tokenlens.schemas import LIVE_LOGS
from tokenlens.streaming.core import PartitionedTable, run_to_end, stream_table
from tokenlens.streaming.jobs import PART_BLOCKS

_TRANSFER = T.StructType(
    [T.StructField("block_number", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("token", "from_address", "to_address", "amount")]
)
_KEY = [T.StructField("tx_hash", T.StringType()), T.StructField("block_hash", T.StringType()), T.StructField("log_index", T.IntegerType())]

STATES = T.StructType(
    [
        *_KEY,
        T.StructField("number", T.LongType()),
        T.StructField(
            "state",
            T.StructType([T.StructField("received_at", T.TimestampType()), T.StructField("removed", T.BooleanType()), T.StructField("transfer", _TRANSFER)]),
        ),
    ]
)
TRANSFERS_NOW = T.StructType([*_KEY, *_TRANSFER.fields])


def live_tables(spark: SparkSession, root: str) -> tuple[PartitionedTable, PartitionedTable]:
    """(states, transfers): the newest state of every log, and the transfers that stand.

    Both are stored by block. New logs lie near the newest one, so a batch touches few parts.
    """
    part = lambda number: F.floor(F.col(number) / PART_BLOCKS)
    return (
        PartitionedTable(spark, f"{root}/states", STATES, part("number")),
        PartitionedTable(spark, f"{root}/transfers", TRANSFERS_NOW, part("block_number")),
    )


def stream_live_transfers(spark: SparkSession, logs_path: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Follow a live log feed and keep a table of all transfers that stand; returns that table.

    A withdrawn transfer leaves the table and comes back when its log is delivered again. Every
    log's newest state is stored, also of withdrawn ones, so a message that arrives late changes
    nothing that a newer one has decided. States combine by taking the larger, in any order and
    any number of times. So the result doesn't depend on how the feed is cut into batches, and a
    batch that runs again after a stop changes nothing.

    A batch rewrites the parts of the tables whose blocks it has logs of, and no others.
    """
    states, transfers = live_tables(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = newest_state(batch, F.max("block_number").alias("number"))
        parts = states.parts_of(batch.select(F.col("block_number").alias("number")))
        if not states.has(batch_id):
            known = states.read(batch_id - 1, parts)
            merged = known.unionByName(fresh).groupBy(*LIVE_KEY, "number").agg(F.max("state").alias("state"))
            states.commit(merged, batch_id, parts)
        transfers.commit(standing_transfers(states.read(batch_id, parts)), batch_id, parts)

    run_to_end(stream_table(spark, logs_path, LIVE_LOGS, files_per_batch), apply, f"{root}/checkpoint")
    return transfers.read()
