"""Hard negatives for contrastive training, found with angular triangle filtering.

Every vector is stored with its length and its angles to a few reference directions. Two
vectors whose angles to one direction differ by d are at least d apart, and at most as far as
both angles together. So the stored angles bound the cosine of any pair, and with the lengths
its score, without looking at the components.

Rows are dealt into cells of bounded size. In a cell they are sorted by direction and angle and
cut into windows. An anchor is scored against the rows of a window only if the window's bounds
reach the scores that the anchor still looks for. The bounds are widened by more than rounding
can amount to; the scores themselves are exact integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.sources.sinks import checkpointed

#: Directions that angles are stored for.
REFERENCES = 16
#: Rows per cell, anchors per group, and rows per window.
CELL, GROUP, WINDOW = 1 << 14, 1 << 13, 256
#: Added to both ends of the bounds, as a share of the largest possible score.
ROUNDING = 1e-6

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def usable_vectors(rows: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """(id, class, anchor, vector) of the rows that can take part, with integer components."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    fit = rows.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64("label").alias("class"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.col("label").isNotNull().alias("labelled"),
    ).where(F.col("id").isNotNull() & F.col("labelled") & F.col("vector").isNotNull() & F.forall("vector", component))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    one = fit.select("id", F.struct("class", "anchor", whole.alias("vector")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    return one.select("id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of one integer matrix; shorter ones are filled up with zeros."""
    length = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(length), width), np.int64)
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def with_angles(vectors: DataFrame) -> DataFrame:
    """Adds each vector's `norm` and its `angles` to the reference directions."""
    # Rows picked by a hash of their id: the same ones in every run, wherever the rows lie.
    picked = vectors.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").toArrow().column(0).combine_chunks()
    width = max([0, *picked.value_lengths().to_pylist()])
    axes = matrix(picked, width).astype(float)
    axes /= np.maximum(np.linalg.norm(axes, axis=1, keepdims=True), 1e-300)

    def measure(batches):
        for batch in batches:
            column = batch.column("vector")
            own = matrix(column, max([width, *column.value_lengths().to_pylist()])).astype(float)
            norm = np.linalg.norm(own, axis=1)
            cosine = own[:, :width] @ axes.T / np.maximum(norm, 1e-300)[:, None]
            angles = np.arccos(np.clip(cosine, -1, 1)).ravel()
            ends = np.arange(len(own) + 1, dtype=np.int32) * len(axes)
            yield pa.record_batch(
                {c: batch.column(c) for c in batch.schema.names} | {"norm": norm, "angles": pa.ListArray.from_arrays(ends, angles)}
            )

    return vectors.mapInArrow(measure, "id long, class long, anchor boolean, vector array<long>, norm double, angles array<double>")


def score_bounds(angles: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray, short: np.ndarray, long: np.ndarray):
    """(least, most) score of each anchor with any row of each window.

    A window's rows have angles from `low` to `high` and lengths from `short` to `long`.
    """
    near = np.zeros((len(angles), len(low)))
    far = np.full(near.shape, math.pi)
    for r in range(angles.shape[1]):
        own = angles[:, r : r + 1]
        near = np.maximum(near, np.maximum(low[:, r] - own, own - high[:, r]))
        far = np.minimum(far, np.minimum(own + high[:, r], 2 * math.pi - own - low[:, r]))
    most, least = np.cos(near), np.cos(far)
    slack = ROUNDING * norm[:, None] * long + 1
    most = norm[:, None] * np.where(most > 0, most * long, most * short) + slack
    least = norm[:, None] * np.where(least > 0, least * short, least * long) - slack
    return least, most


def exact_type(largest: float) -> type:
    """The fastest number type in which sums up to `largest` stay exact integers."""
    return np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else object


def best_in_cell(anchors: pa.Table, rows: pa.Table, same: bool, most: int) -> pa.Table:
    """(anchor, slot, id, score): the `most` best rows of the cell in each slot of each anchor.

    A slot is a range of scores, `low` to `high`. Only rows of the anchor's class count, or only
    the others.
    """
    found = {"anchor": [], "slot": [], "id": [], "score": []}
    if len(anchors) and len(rows):
        column = lambda t, c: t.column(c).combine_chunks()
        flat = lambda t, c: np.stack(column(t, c).to_numpy(zero_copy_only=False)) if len(t) else np.zeros((0, 0))
        angles = flat(rows, "angles")
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest))
        rows, angles = rows.take(pa.array(order)), angles[order]
        a_angles, low, high = flat(anchors, "angles"), flat(anchors, "low"), flat(anchors, "high")
        norm, a_norm = rows.column("norm").to_numpy(), anchors.column("norm").to_numpy()
        width = max(column(t, "vector").value_lengths().to_numpy(zero_copy_only=False).max() for t in (anchors, rows))
        kind = exact_type(norm.max() * a_norm.max())
        mine, theirs = (matrix(column(t, "vector"), width).astype(kind) for t in (anchors, rows))
        ids, group = rows.column("id").to_numpy(), rows.column("class").to_numpy()
        a_ids, a_group = anchors.column("id").to_numpy(), anchors.column("class").to_numpy()

        starts = np.arange(0, len(ids), WINDOW)
        part = lambda f, x: f.reduceat(x, starts, axis=0)
        least, best = score_bounds(a_angles, a_norm, part(np.minimum, angles), part(np.maximum, angles), part(np.minimum, norm), part(np.maximum, norm))
        # Best rows so far, first by score, then by id. Unused places have no id.
        top_score = np.full((*low.shape, most), _LOWEST, np.int64)
        top_id = np.full(top_score.shape, _HIGHEST, np.int64)
        for k in np.argsort(-best.max(axis=0), kind="stable").tolist():
            floor = np.maximum(low, top_score[:, :, -1])
            looking = np.flatnonzero(((best[:, k : k + 1] >= floor) & (least[:, k : k + 1] <= high)).any(axis=1))
            if not len(looking):
                continue
            span = slice(k * WINDOW, (k + 1) * WINDOW)
            score = (mine[looking] @ theirs[span].T).astype(np.int64)
            fits = (a_group[looking, None] == group[span]) == same
            fits &= a_ids[looking, None] != ids[span]
            for slot in range(low.shape[1]):
                hit, at = np.nonzero(fits & (score >= floor[looking, slot, None]) & (score <= high[looking, slot, None]))
                if not len(hit):
                    continue
                who = np.unique(hit)
                owner = np.concatenate([np.repeat(looking[who], most), looking[hit]])
                value = np.concatenate([top_score[looking[who], slot].ravel(), score[hit, at]])
                name = np.concatenate([top_id[looking[who], slot].ravel(), ids[span][at]])
                order = np.lexsort((name, -value.astype(object) if kind is object else ~value, owner))
                owner, value, name = owner[order], value[order], name[order]
                first = np.searchsorted(owner, looking[who])
                take = first[:, None] + np.arange(most)
                top_score[looking[who], slot], top_id[looking[who], slot] = value[take], name[take]
        who, slot, place = np.nonzero(top_id != _HIGHEST)
        found = {"anchor": a_ids[who], "slot": slot, "id": top_id[who, slot, place], "score": top_score[who, slot, place]}
    return pa.table({"anchor": pa.array(found["anchor"], pa.int64()), "slot": pa.array(found["slot"], pa.int32()),
                     "id": pa.array(found["id"], pa.int64()), "score": pa.array(found["score"], pa.int64())})


def best_rows(anchors: DataFrame, vectors: DataFrame, rows: int, same: bool, most: int) -> DataFrame:
    """(anchor, slot, id, score, rank): best_in_cell over all cells; `rows` is the number of vectors."""
    cells, groups = -(-rows // CELL) or 1, -(-rows // (CELL * GROUP)) or 1
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.withColumn("group", deal(groups, 1)).withColumn("cell", every(cells))
    # New names for the columns, as both sides come from one table.
    right = vectors.select(*[F.col(c).alias(c) for c in vectors.columns if c != "anchor"])
    right = right.withColumn("cell", deal(cells, 2)).withColumn("group", every(groups))
    found = (
        left.groupBy("cell", "group").cogroup(right.groupBy("cell", "group"))
        .applyInArrow(lambda a, b: best_in_cell(a, b, same, most), "anchor long, slot int, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` has vec_id, label and embedding; `anchor` says which rows are anchors. Components are
    multiplied by `scale` and rounded down; a score is the inner product of two such vectors. An
    anchor's positives are the best-scoring other rows of its label. The negatives of a positive
    are the best rows of other labels whose score is `low` to `high` hundredths of the positive's.
    Equal scores are ordered by vec_id.

    Rows without an id, a label or a vector take no part, nor do those with a null or non-finite
    component. Of rows that share an id one counts. Shorter vectors count as filled up with
    zeros. Other columns are ignored. An empty table gives no rows. Scores must fit in 64 bits.
    """
    vectors = checkpointed(with_angles(usable_vectors(rows, anchor, scale)))
    total = vectors.count()
    anchors = vectors.where("anchor").drop("anchor")
    whole = anchors.withColumn("low", F.array(F.lit(_LOWEST))).withColumn("high", F.array(F.lit(_HIGHEST)))
    near = best_rows(whole, vectors, total, True, positives)
    near = checkpointed(near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("slot")))

    # Shares in whole numbers, rounded inwards: a score is 100 * q + r. Slots without a positive get an empty range.
    share = lambda percent, up: F.expr(
        f"(positive_score - pmod(positive_score, 100)) div 100 * {percent} + (pmod(positive_score, 100) * {percent} + {up}) div 100"
    )
    ranges = near.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("slot", F.struct(share(low, 99).alias("low"), share(high, 0).alias("high"))))).alias("of"))
    slots = F.array(*[F.lit(k) for k in range(positives)])
    edge = lambda name, other: F.transform(slots, lambda k: F.coalesce(F.try_element_at("of", k)[name], F.lit(other)))
    ranges = ranges.select(F.col("anchor").alias("id"), edge("low", 1).alias("low"), edge("high", 0).alias("high"))
    far = best_rows(anchors.join(ranges, "id"), vectors, total, False, negatives)
    return far.join(near, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
