"""Benchmark decontamination by greedy string tiling.

A document is compared with a test item only where they share a run of words, found by hash.
The longest common runs are then marked one after the other, each word once, so a passage whose
sentences were reordered is covered as well as an exact one. The share of an item's words that
the tiles cover decides.

Test items are read in blocks of bounded size, each sent to all tasks; documents stream past.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlens.llm import words as w

#: Words of test items that one pass over the documents looks for.
BLOCK_WORDS = 4_000_000
#: Bits of a run's hash that a first, cheap look-up tests.
FILTER_BITS = 22


@dataclass
class Items:
    """A block of test items, with every run of `run` words in order of its code."""

    run: int
    ids: list
    tokens: list[np.ndarray]
    code: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def item_blocks(items: DataFrame, run: int) -> Iterator[Items]:
    """The distinct items (item_id, text) in blocks of at most `BLOCK_WORDS` words, or one item.

    An item of fewer than `run` words can't be told from chance and is left out.
    """
    ids, tokens, held = [], [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        code = w.words(pa.array([row.text], pa.string())).code
        if len(code) < run:
            continue
        if held and held + len(code) > BLOCK_WORDS:
            yield _indexed(run, ids, tokens)
            ids, tokens, held = [], [], 0
        ids.append(row.item_id)
        tokens.append(code)
        held += len(code)
    if ids:
        yield _indexed(run, ids, tokens)


def _indexed(run: int, ids: list, tokens: list[np.ndarray]) -> Items:
    runs = [w.ngrams(t, run) for t in tokens]
    code = np.concatenate(runs)
    item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    place = np.concatenate([np.arange(len(r)) for r in runs])
    order = np.argsort(code, kind="stable")
    filter = np.zeros(1 << FILTER_BITS, bool)
    filter[code >> np.uint64(64 - FILTER_BITS)] = True
    return Items(run, ids, tokens, code[order], item[order], place[order], filter)


def tile(item: np.ndarray, text: np.ndarray, starts: np.ndarray, places: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length) of two word sequences.

    `starts` and `places` are the seeds: positions in the item and the text where `run` equal
    words begin. The longest remaining match is marked first (ties: first in the item, then in
    the text); what others lose to it is cut off, and they compete again with the rest.
    """
    order = np.lexsort((starts, places - starts))
    starts, places = starts[order], places[order]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(places - starts) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(starts))) + run - 1
    matches = [(-n, i, j) for n, i, j in zip(length.tolist(), starts[first].tolist(), places[first].tolist())]
    heapq.heapify(matches)
    used_item, used_text, tiles = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while matches:
        n, i, j = heapq.heappop(matches)
        taken = used_item[i : i - n] | used_text[j : j - n]
        if not taken.any():
            used_item[i : i - n] = used_text[j : j - n] = True
            tiles.append((i, j, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= run:
                heapq.heappush(matches, (a - b, i + a, j + a))
    return sorted(tiles)


def overlaps(texts: pa.Array, items: Items, coverage: float) -> Iterator[tuple[int, int, float, list]]:
    """(text, item, share of the item covered, tiles) where the share reaches `coverage`."""
    found = w.words(texts)
    runs = w.ngrams(found.code, items.run)
    hit = np.flatnonzero(items.filter[runs >> np.uint64(64 - FILTER_BITS)] & w.whole(found.offsets, items.run, len(found.code)))
    low, high = np.searchsorted(items.code, runs[hit]), np.searchsorted(items.code, runs[hit], "right")
    hit, low, high = (x[high > low] for x in (hit, low, high))
    if not len(hit):
        return
    ends = np.cumsum(high - low)
    entry = np.arange(ends[-1]) + np.repeat(high - ends, high - low)
    at = np.repeat(hit, high - low)
    text = np.searchsorted(found.offsets, at, "right") - 1
    pair = text * len(items.ids) + items.item[entry]
    order = np.argsort(pair, kind="stable")
    cuts = np.flatnonzero(np.diff(pair[order])) + 1
    for group in np.split(order, cuts):
        t, k = int(text[group[0]]), int(items.item[entry[group[0]]])
        starts, length = items.place[entry[group]], len(items.tokens[k])
        within = np.zeros(length + 1, np.int64)
        np.add.at(within, starts, 1)
        np.add.at(within, starts + items.run, -1)
        if np.count_nonzero(np.cumsum(within)) < coverage * length:
            continue
        own = found.code[found.offsets[t] : found.offsets[t + 1]]
        tiles = tile(items.tokens[k], own, starts, at[group] - found.offsets[t], items.run)
        share = sum(n for _, _, n in tiles) / length
        if share >= coverage:
            yield t, k, share, tiles


def find_leaks(docs: DataFrame, items: DataFrame, run: int = 5, coverage: float = 0.6) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) where a document holds `coverage` of a test item or more.

    `items` has item_id and text. A tile is a run of at least `run` words: its first word in the
    item and in the document, both from 0, and its length. Letters A-Z count as a-z.

    A null or empty text holds nothing. A null doc_id or item_id is returned as such. Repeated
    documents each get their rows; repeated items count once. Other columns are ignored. An
    empty table on either side gives no rows.
    """
    schema = "doc_id long, item_id long, coverage double, tiles array<struct<item_start:int,text_start:int,words:int>>"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, run):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for piece in w.pieces(batches):
                ids, held = piece.column("doc_id").to_pylist(), sent.value
                rows = [
                    (ids[t], held.ids[k], share, [dict(zip(("item_start", "text_start", "words"), x)) for x in tiles])
                    for t, k, share, tiles in overlaps(piece.column("text"), held, coverage)
                ]
                if rows:
                    tile_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("item_start", "text_start", "words")]))
                    types = (pa.int64(), pa.int64(), pa.float64(), tile_type)
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "tiles"])

        out = out.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, run: int = 5, coverage: float = 0.6) -> DataFrame:
    """The rows of `docs` that hold less than `coverage` of every test item, unchanged.

    The cases named in `find_leaks` hold; a row without text or doc_id is judged like any other.
    """
    for block in item_blocks(items, run):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for piece in w.pieces(batches):
                keep = np.ones(piece.num_rows, bool)
                keep[[t for t, *_ in overlaps(piece.column("text"), sent.value, coverage)]] = False
                yield piece.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
