"""Fixed phrases of each language, mined with stripes.

A stripe belongs to a run of words, its prefix, and counts the words that follow it. Tasks build
stripes for their own texts and the stripes of one prefix are then added up element by element.
An entry of the merged stripe is the frequency of the prefix with one more word, and the largest
entry tells whether some longer phrase has taken the prefix over.

Phrases grow by one word at a time. A run can only be frequent when the runs without its last and
without its first word are, so stripes hold no others. What was frequent is sent to the tasks as
a bitmap of fixed size. Where it gets crowded more entries are counted than needed, but the
result is the same. Stripes of very frequent prefixes are split by the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.functions.exact import floor_div
from tokenlens.llm import words as w
from tokenlens.llm.bitmaps import bitmap, in_bitmap
from tokenlens.sources.sinks import checkpointed

#: Bytes that end a piece of text; phrases don't reach over them.
BREAK = np.zeros(256, bool)
BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
#: Entries that a task collects before it passes stripes on.
HELD = 1 << 22
#: A prefix with a share of one in HOT of all words has its stripe split into PARTS.
HOT, PARTS = 4096, 32
#: Stripes travel in so many bundles, by their prefix and part.
BUNDLES = 4096


def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, w.Words, np.ndarray, np.ndarray]]:
    """(rows, words, codes, piece): `codes` tell languages apart, `piece` numbers the pieces of text."""
    for rows in w.pieces(batches):
        found = w.words(rows.column("text"), w.SPACE | BREAK)
        lang = rows.column("lang_code").to_numpy().view(np.uint64)[found.row]
        breaks = np.cumsum(BREAK[found.data], dtype=np.int64)
        piece = (breaks[found.start] if len(found.start) else np.zeros(0, np.int64)) + found.row
        yield rows, found, w.mix(found.code ^ lang), piece


def substrings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """data[start[0]:end[0]], data[start[1]:end[1]], ... as strings."""
    ends = np.concatenate([[0], np.cumsum(end - start)])
    taken = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)]
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(taken)]
    return pa.Array.from_buffers(pa.string(), len(start), buffers)


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, code, word, f) for every word, and a row without a word for each language's total."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found, code, _ in coded(batches):
            code, first, n = np.unique(code, return_index=True, return_counts=True)
            data = w.LOWER[found.data]
            own = {
                "lang": rows.column("lang").take(pa.array(found.row[first])), "code": w.signed(code),
                "word": substrings(data, found.start[first], found.end[first]), "f": n.astype(np.int64),
            }
            yield pa.record_batch(own)
            nothing = pa.nulls(rows.num_rows, pa.int64())
            total = {"lang": rows.column("lang"), "code": nothing, "word": nothing.cast(pa.string()), "f": np.diff(found.offsets)}
            yield pa.record_batch(total)

    found = texts.mapInArrow(count, "lang string, code long, word string, f long")
    return found.groupBy("lang", "code", "word").agg(F.sum("f").alias("f"))


def added_up(prefix: np.ndarray, following: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same entries with one for each pair of prefix and next word, in their order."""
    order = np.lexsort((following, prefix))
    prefix, following = prefix[order], following[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(prefix) != 0) | (np.diff(following) != 0)
    first = np.flatnonzero(new)
    return prefix[first], following[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def stripes(texts: DataFrame, length: int, frequent: np.ndarray, hot: np.ndarray) -> DataFrame:
    """(bundle, prefix, following, n): each task's stripes for prefixes of `length` words, many in a row.

    `n` counts the words in `following` after those in `prefix`. All entries of a prefix are in one
    bundle, but those of the prefixes in `hot`, which are split into parts.
    """

    most = HELD

    def bundled(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        prefix, following, n = held[0]
        part = np.where(np.isin(prefix, hot), following % np.uint64(PARTS), np.uint64(0))
        bundle = (w.mix(prefix + part) % np.uint64(BUNDLES)).astype(np.int32)
        order = np.argsort(bundle, kind="stable")
        bundle = bundle[order]
        first = np.flatnonzero(np.diff(bundle, prepend=-1))
        lists = lambda x: pa.ListArray.from_arrays(np.append(first, len(bundle)).astype(np.int32), x[order])
        columns = {"prefix": w.signed(prefix), "following": w.signed(following), "n": n.astype(np.int32)}
        return pa.record_batch({"bundle": bundle[first]} | {name: lists(x) for name, x in columns.items()})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for _, _, code, piece in coded(batches):
            if len(code) <= length:
                continue
            runs = w.ngrams(code, length)
            known = in_bitmap(frequent, runs)
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[length:] == piece[: len(piece) - length]))
            held.append(added_up(runs[at], code[at + length], np.ones(len(at), np.int64)))
            if sum(len(x[0]) for x in held) > most or len(held) > 64:
                held = [added_up(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) > most // 2:
                    yield bundled(held)
                    held = []
        if held:
            yield bundled([added_up(*map(np.concatenate, zip(*held)))])

    return texts.mapInArrow(build, "bundle int, prefix array<long>, following array<long>, n array<int>")


def merged(stripes: DataFrame, least: int) -> DataFrame:
    """(prefix, following, f): the entries of at least `least` in the sum of all stripes."""
    # The stripes of a prefix meet in one place; their entries are then added up without moving again.
    entries = stripes.repartition("bundle").select("bundle", F.inline(F.arrays_zip("prefix", "following", "n")))
    total = entries.groupBy("bundle", "prefix", "following").agg(F.sum("n").alias("f"))
    return total.where(F.col("f") >= least).select("prefix", "following", "f")


def longer_phrases(entries: DataFrame, shorter: DataFrame, single: DataFrame) -> DataFrame:
    """The phrases that stripe entries stand for, in the form of `shorter`, which holds the prefixes."""
    last = single.select(F.col("code").alias("following"), F.col("phrase").alias("last"))
    found = entries.join(shorter.select(F.col("code").alias("prefix"), "lang", "phrase", "words"), "prefix").join(last, "following")
    found = found.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), F.concat("words", F.array("following")).alias("words"), "f")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.stack(batch.column("words").to_numpy(zero_copy_only=False)).view(np.uint64)
            size = codes.shape[1]
            run = lambda a, b: w.ngrams(codes[:, a:b].ravel(), b - a)[:: b - a]
            pairs = np.stack([np.stack([run(0, k), run(k, size)], 1) for k in range(1, size)], 1)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(w.signed(pairs.ravel())), 2 * (size - 1)).cast(pa.list_(pa.int64()))
            columns = {c: batch.column(c) for c in ("lang", "phrase", "words", "f")}
            yield pa.record_batch(columns | {"code": w.signed(run(0, size)), "parts": flat})

    return found.mapInArrow(cut, "lang string, phrase string, words array<long>, f long, code long, parts array<long>")


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): all runs of up to `longest` words found `least` times, and each language's words.

    A phrase has a `code`; `parts` has the codes of its two parts for each place to cut it.
    """
    counts = checkpointed(word_counts(texts).where((F.col("f") >= least) | F.col("code").isNull()))
    totals = counts.where("code is null").select("lang", F.col("f").alias("n"))
    none = F.array().cast("array<long>")
    single = counts.where("code is not null").select("lang", F.col("word").alias("phrase"), F.array("code").alias("words"), "f", "code", none.alias("parts"))
    every = totals.agg(F.sum("n")).first()[0] or 0
    phrases = latest = single
    for length in range(1, longest):
        # Fewer than HOT runs of one length can have such a share of all words.
        hot = latest.where(F.col("f") * HOT > every).select("code").toArrow().column(0).to_numpy().view(np.uint64)
        entries = merged(stripes(texts, length, bitmap(latest, F.col("code")), hot), least)
        latest = checkpointed(longer_phrases(entries, latest, single))
        phrases = phrases.union(latest)
    return phrases, totals


def not_taken_over(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases of two words or more that no longer phrase holds in `percent` hundredths of all places.

    Only phrases with one more word matter: whatever holds a still longer one holds those as often.
    """
    size = F.size("words")
    # The two phrases with one word less: without the first word, and the prefix, without the last.
    inner = F.explode(F.array(F.get("parts", 1), F.get("parts", 2 * size - 4)))
    largest = phrases.where(size > 2).select(inner.alias("code"), "f").groupBy("code").agg(F.max("f").alias("longer"))
    found = phrases.where(size > 1).join(largest, "code", "left")
    return found.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("f") * percent)).drop("longer")


def find_collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, percent: int = 100, most: int | None = 2000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `most` best phrases of each language, or all of them.

    Letters A-Z count as a-z. A phrase has 2 to `longest` words within a piece of text, which ends
    at one of .,;:!? or a line break, and is found `least` times or more, `a` times in all. Cut
    in two, its parts are found `l` and `r` times; with `n` words in the language its score is
    1000 * a * n / (l * r), rounded down, at the place that gives the least. A phrase goes when a
    longer one holds `percent` hundredths of its occurrences.

    Equal scores are ordered by `a`, then by the phrase. A null language counts as `und`, a null
    text as empty. Repeated rows count each time. Other columns are ignored. Without a phrase
    there are no rows. Scores are exact up to 38 digits in 1000 * a * n.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_code"), "text")
    phrases, totals = frequent_phrases(texts, longest, least)

    cuts = F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(F.get("parts", 2 * k - 2).alias("left"), F.get("parts", 2 * k - 1).alias("right"))))
    cut = not_taken_over(phrases, percent).select("lang", "phrase", F.col("f").alias("a"), cuts.alias("k", "cut"))
    found = lambda side, name: phrases.select(F.col("code").alias(side), F.col("f").alias(name))
    cut = cut.select("lang", "phrase", "a", "k", "cut.*").join(found("left", "l"), "left").join(found("right", "r"), "right").join(F.broadcast(totals), "lang")
    number = lambda c: F.col(c).cast("decimal(38,0)")
    whole = lambda x: x.cast("decimal(38,0)")
    score = floor_div(whole(whole(number("a") * number("n")) * 1000), whole(number("l") * number("r"))).cast("long")
    best = cut.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    if most is not None:
        # The best of each part of a language first, so that no task sorts all of its phrases.
        best = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).withColumn("rank", rank("lang", "part"))
        best = best.where(F.col("rank") <= most)
    ranked = best.withColumn("rank", rank("lang"))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
