"""Mixing sources to target weights by weighted random sampling without replacement.

Each source has a budget of words. Whole passes over the source come first; the rest is a
sample in which every document draws an exponential key whose rate is its quality, and the
smallest keys win (Efraimidis and Spirakis). Keys are ranked within a source by nested key
ranges whose totals are summed first, so that no source is ever sorted by one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlens.llm import words as w
from tokenlens.operators.ordering import global_row_number, running_totals
from tokenlens.sources.sinks import checkpointed

#: Key ranges, coarse and fine, that the running totals of one source are split into.
RANGES = (64, 4096)
#: Passes that fill what the first selection leaves of a budget with documents that still fit.
FILLS = 2


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, row_key, size, quality): words of each text and its share of letters.

    `row_key` is a hash of the row's doc_id, source and text; repeated rows share it.
    """
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches):
            data, start, end, offsets, begin = w.spans(piece.column("text"))
            letters = np.concatenate([[0], np.cumsum(letter[data])])[begin]
            length = np.concatenate([[0], np.cumsum(end - start)])[offsets]
            quality = np.diff(letters) / np.maximum(np.diff(length), 1)
            columns = {k: piece.column(k) for k in ("doc_id", "source", "row_key")}
            yield pa.record_batch(columns | {"size": np.diff(offsets).astype(np.int64), "quality": quality})

    rows = docs.select(F.col("doc_id").cast("long"), "source", row_key().alias("row_key"), "text")
    return rows.mapInArrow(measure, "doc_id long, source string, row_key long, size long, quality double")


def row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, place, source_size, target): the words each source should give to the mix.

    Sources in code-point order, null last, take the `weights` in turn. The mix holds `share`
    times all words, but a source at most `most` times its own; what that frees is shared
    out again by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    first = F.coalesce(F.ascii("source"), F.lit(1 << 30))
    ranked = global_row_number(sources, [F.asc_nulls_last("source")], [first], name="place")
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = checkpointed(ranked.withColumn("weight", weight))
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    # Raise the words per unit of weight until the sources below their limit take all the rest.
    level, capped = None, F.lit(False)
    while True:
        held, open_weight = ranked.agg(
            F.sum(F.when(capped, F.col("source_size") * most)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not open_weight or level == (new := (total - (held or 0)) / open_weight):
            break
        level = new
        capped = F.col("source_size") * most <= F.col("weight") * level
    target = F.least(F.col("source_size") * float(most), F.col("weight") * (level or 0.0))
    return ranked.select("source", "place", "source_size", target.alias("target"))


def _within(rows: DataFrame) -> DataFrame:
    """The rows (place, row_key, size, draw, room) that fit into `room` in the order of `draw`."""
    # Draws of good texts lie near 1 and those of poor ones far above; their logarithms spread over the ranges.
    even = F.greatest(F.lit(0.0), F.least((F.log("draw") + 12) / 24, F.lit(1.0)))
    totals = running_totals(
        rows, [F.col("draw"), F.col("row_key")], [F.floor(even * n) for n in RANGES], {"upto": F.col("size")}, ["place"]
    )
    return totals.where("upto <= room").select("place", "row_key", "size")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17
) -> DataFrame:
    """One row per row of `docs` (doc_id, source, text, ...) with what the mix takes of it.

    Returns doc_id, row_key, size (words), source_size, target (of its source), copies (how
    often the mix holds the document) and taken (size times copies). Documents are taken
    whole. Their quality is the share of letters among their characters. The same rows and
    seed give the same mix.

    A null or empty text has size 0. A null source is a source of its own. Repeated rows are
    taken or left together. Other columns are ignored. An empty table gives no rows.
    """
    sized = checkpointed(sized_documents(docs))
    targets = checkpointed(source_targets(sized, weights, share, most))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs.cast("int"))
    plan = plan.withColumn("room", F.col("target") - F.col("epochs") * F.col("source_size"))
    placed = sized.join(F.broadcast(plan) if plan.count() < 10_000 else plan, sized["source"].eqNullSafe(plan["source"]))

    chance = (F.xxhash64("row_key", F.lit(seed)).bitwiseAND((1 << 53) - 1) + 0.5) / float(1 << 53)
    draw = -F.log(chance) / F.greatest(F.pow("quality", F.lit(2)), F.lit(1e-3))
    left = placed.groupBy("place", "row_key", "room", "quality").agg(F.sum("size").alias("size")).where("size > 0")
    left = checkpointed(left.select("place", "row_key", "size", "room", draw.alias("draw")))
    chosen = checkpointed(_within(left))
    for _ in range(FILLS):
        used = chosen.groupBy("place").agg(F.sum("size").alias("used"))
        rest = left.join(chosen.select("row_key"), "row_key", "left_anti").join(used, "place", "left")
        rest = rest.withColumn("room", F.col("room") - F.coalesce("used", F.lit(0))).drop("used").where("size <= room")
        chosen = checkpointed(chosen.union(_within(rest)))

    copies = F.col("epochs") + F.when(F.col("extra"), 1).otherwise(0)
    return (
        placed.join(chosen.select("row_key", F.lit(True).alias("extra")), "row_key", "left")
        .withColumn("copies", copies)
        .select("doc_id", "row_key", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )
