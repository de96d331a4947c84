"""Chain reorganisations: blocks off the surviving chain, and what a live log feed withdrew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlens.functions import evm
from tokenlens.operators.forest import climb
from tokenlens.operators.logs import decode_columns
from tokenlens.sources.sinks import checkpointed

#: One log of a live feed: the same log in another block is another one.
LIVE_KEY = ["tx_hash", "block_hash", "log_index"]

TRANSFER_FIELDS = ["block_number", "token", "from_address", "to_address", "amount"]


def with_parent(seen: DataFrame) -> DataFrame:
    """(node, parent, block_number, seen_at): `parent` is null where the block's parent is not in the table."""
    parents = seen.select(F.col("block_hash").alias("parent"), F.col("block_number").alias("lower"))
    known = (F.col("parent_hash") == F.col("parent")) & (F.col("lower") < F.col("block_number"))
    return seen.join(parents, known, "left").select(F.col("block_hash").alias("node"), "parent", "block_number", "seen_at")


def numbered(seen: DataFrame) -> DataFrame:
    """(node, hash, parent_hash, block_number): the best block first, so the smaller `node` is the better tip.

    The hashes are packed; a number takes the place of one in all steps that move every block.
    """
    best_first = seen.orderBy(-F.col("block_number"), "seen_at", "block_hash")
    packed = [evm.pack_hex(F.col(c), 64).alias(name) for c, name in (("block_hash", "hash"), ("parent_hash", "parent_hash"))]
    return checkpointed(best_first.select(F.monotonically_increasing_id().alias("node"), *packed, "block_number"))


def parent_numbers(blocks: DataFrame) -> DataFrame:
    """(node, parent, block_number): `parent` is null where the block's parent is not in the table. `blocks` come from `numbered`."""
    parents = blocks.select(F.col("hash").alias("above"), F.col("node").alias("parent"), F.col("block_number").alias("lower"))
    known = (F.col("parent_hash") == F.col("above")) & (F.col("lower") < F.col("block_number"))
    return blocks.select("node", "parent_hash", "block_number").join(parents, known, "left").select("node", "parent", "block_number")


def orphaned_blocks(seen: DataFrame) -> DataFrame:
    """Every block that fell off its tree's surviving chain, with the fork and its replacement.

    A tree's tip is its highest block; of several, the one seen first, then the one with the
    smallest hash. The tip and its ancestors survive. `fork_hash` is a block's nearest surviving
    ancestor, `depth` the number of parents up to it, and `replaced_by` the surviving block of
    the same height, if any.
    """
    known = numbered(seen)
    blocks = checkpointed(parent_numbers(known))
    trees = climb(blocks.select("node", "parent", F.col("node").alias("value"))).select("node", "root", "least")
    tips = trees.groupBy("root").agg(F.min("node").alias("tip"))
    # A block survives when the best block above it is its tree's tip.
    survives = (F.col("node") == F.col("root")) | (F.col("least") == F.col("tip"))
    placed = checkpointed(trees.join(tips, "root").select("node", "root", survives.alias("survives")).join(blocks, "node"))

    lasting = placed.where("survives").select(F.col("node").alias("lasting"), F.col("block_number").alias("height"), F.col("root").alias("tree"))
    lost = placed.where("not survives").select("node", "parent", "block_number", "root")
    forks = lost.select(F.col("parent").alias("lasting")).join(lasting, "lasting", "left_semi").distinct()
    value = F.lit(0).alias("value")
    branches = climb(lost.select("node", "parent", value).union(forks.select("lasting", F.lit(None).cast("long"), value)))
    out = lost.join(branches.select("node", F.col("root").alias("fork"), F.col("steps").alias("depth")), "node")
    same_height = (F.col("root") == F.col("tree")) & (F.col("block_number") == F.col("height"))
    out = checkpointed(out.join(lasting, same_height, "left").select("node", "block_number", "fork", "depth", "lasting"))

    # Only the blocks that the result names get their hashes back.
    named = out.select(F.explode(F.array("node", "fork", "lasting")).alias("node")).distinct()
    named = checkpointed(known.join(named, "node", "left_semi").select("node", evm.unpack_hex(F.col("hash"), 64).alias("hash"), "block_number"))
    own = named.select("node", F.col("hash").alias("block_hash"))
    fork = named.select(F.col("node").alias("fork"), F.col("hash").alias("fork_hash"), F.col("block_number").alias("fork_number"))
    instead = named.select(F.col("node").alias("lasting"), F.col("hash").alias("replaced_by"))
    return out.join(own, "node").join(fork, "fork").join(instead, "lasting", "left").select(
        "block_hash", "block_number", "fork_hash", "fork_number", "depth", "replaced_by"
    )


def decoded_if(shaped: Column) -> Column:
    """The decoded Transfer of a log row, or null where `shaped` is false."""
    columns = [F.col("block_number"), *decode_columns()[3:]]
    return F.when(shaped, F.struct(*columns))


def newest_state(logs: DataFrame, *more: Column) -> DataFrame:
    """(LIVE_KEY, state, more) of each log; state has received_at, removed and the decoded `transfer`.

    The newest rows decide. The largest state wins, so a withdrawal counts before a delivery of
    the same instant and a readable Transfer before other rows. States of any parts of a feed can
    be combined by taking the largest again, in any order and as often as one likes.
    """
    state = F.struct("received_at", "removed", decoded_if(evm.is_usable_transfer()).alias("transfer"))
    return logs.withColumn("state", state).groupBy(*LIVE_KEY).agg(F.max("state").alias("state"), *more)


def standing_transfers(states: DataFrame) -> DataFrame:
    """The transfers that were delivered and not withdrawn since."""
    stands = ~F.col("state.removed") & F.col("state.transfer").isNotNull()
    return states.where(stands).select(*LIVE_KEY, *[f"state.transfer.{c}" for c in TRANSFER_FIELDS])


def reorged_block_report(logs: DataFrame) -> DataFrame:
    """Withdrawn transfers whose transaction stands in another block, and which block that is.

    Any standing log of the transaction shows where it went; of several blocks the highest counts.
    """
    newest = F.max(F.struct("received_at", "removed"))["removed"]
    transfer = F.max(decoded_if(evm.is_transfer_shaped()))
    found = checkpointed(
        logs.groupBy(*LIVE_KEY).agg(newest.alias("removed"), transfer.alias("transfer"), F.max("block_number").alias("number"))
    )
    moved = found.where("removed and transfer is not null").select(*LIVE_KEY, *[f"transfer.{c}" for c in TRANSFER_FIELDS])
    now = found.where("not removed").groupBy("tx_hash", F.col("block_hash").alias("new_block_hash")).agg(F.max("number").alias("new_block_number"))
    place = F.max(F.struct("new_block_number", "new_block_hash")).alias("place")
    target = moved.select(*LIVE_KEY).join(now, "tx_hash").where("block_hash <> new_block_hash").groupBy(*LIVE_KEY).agg(place)
    return moved.join(target, LIVE_KEY).select(
        "block_hash", "tx_hash", "log_index", *TRANSFER_FIELDS, "place.new_block_hash", "place.new_block_number"
    )


def ancestors(blocks: DataFrame, depth: int) -> DataFrame:
    """(node, ancestor): the block `depth` parents below each block that has so many.

    `blocks` has node and parent. The steps are taken in powers of two.
    """
    jump = blocks.where(F.col("parent").isNotNull()).select("node", "parent")
    out = None
    while depth:
        if depth % 2:
            out = jump.select("node", F.col("parent").alias("ancestor")) if out is None else (
                out.join(jump.select(F.col("node").alias("ancestor"), "parent"), "ancestor").select("node", F.col("parent").alias("ancestor"))
            )
            out = checkpointed(out)
        depth //= 2
        if depth:
            further = jump.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            jump = checkpointed(jump.join(further, "parent").select("node", F.col("next").alias("parent")))
    return out


def confirmed_transfers(transfers: DataFrame, logs: DataFrame, seen: DataFrame, depth: int = 12) -> DataFrame:
    """Standing transfers with `depth` further blocks built on theirs, and when that was first so.

    `first_seen` is when any log of the transaction first arrived, and `moved` tells whether it was
    also delivered in another block. Blocks on any branch confirm.
    """
    blocks = checkpointed(with_parent(seen))
    above = ancestors(blocks, depth).join(blocks.select("node", "seen_at"), "node")
    confirmed = above.groupBy(F.col("ancestor").alias("block_hash")).agg(F.min("seen_at").alias("confirmed_at"))
    history = logs.groupBy("tx_hash").agg(
        F.min("received_at").alias("first_seen"), (F.min("block_hash") != F.max("block_hash")).alias("moved")
    )
    return transfers.join(confirmed, "block_hash").join(history, "tx_hash").select(*transfers.columns, "confirmed_at", "first_seen", "moved")
