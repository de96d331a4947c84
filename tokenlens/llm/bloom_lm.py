"""Language-model scores from log-frequency Bloom filters of word pairs.

The model interpolates word pairs with single words. Pair counts are quantised on a logarithmic
scale, and a pair of level q is put into a filter q times, once with each number up to q; a
reader probes with 1, 2, ... until a probe fails, which gives the count back. Single-word counts
are exact: frequent words come with the model, all others from a join with the count table.

Every pair of the training texts is stored, so the model grows with them, but no task holds all
of it. The pairs are dealt into shards of bounded size by their hash, with one filter each, and
the tokens of the texts go to the shard of their pair. Only frequent words and pairs are sent to
all tasks: at most `WORD_SHARE` words and `PAIR_SHARE` pairs can have a share of one in that many.
So no shard gets a crowd of equal pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlens.llm import words as w
from tokenlens.sources.sinks import checkpointed

WORD_SHARE = 1 << 21
PAIR_SHARE = 1 << 18
#: Training tokens per shard, which its pairs can't outnumber.
SHARD = 1 << 20
#: Added to the count of every word, and of one unknown word.
SMOOTHING = 0.1
#: Levels per doubling of a count, filter bits per entry, and hashes per entry.
LEVELS = 2
ENTRY_BITS = 20
HASHES = 10
#: Code of the end of a text, which also stands before the first word of one.
END = np.uint64(1)

#: Records on their way to a shard are packed, at most so many in a row.
PACKED = 256
PACKED_FIELDS = "shard int, kind int, data binary"
#: Kinds of packed rows. A shard's filter sorts before the tokens that it is asked for.
FILTER, TOKENS, SUMS, FREQUENT, WORDS = range(5)
#: How often a pair occurs, and the word it starts with.
COUNT = np.dtype([("pair", "u8"), ("before", "u8"), ("n", "i8")])
#: What the pairs of one shard say of the word they start with: its occurrences, their stored counts, and how many there are.
WORD = np.dtype([("code", "i8"), ("n", "i8"), ("stored", "f8"), ("pairs", "i8"), ("once", "i8"), ("twice", "i8")])
#: A token: its text, its pair, the count of its word, and the count and rest of the word before.
TOKEN = np.dtype([("text", "i8"), ("pair", "u8"), ("n", "i8"), ("seen", "f4"), ("rest", "f4")])
#: Sums over tokens of a text.
SUM = np.dtype([("row_key", "i8"), ("n_tokens", "i8"), ("n_known", "i8"), ("base_score", "f8"), ("score", "f8")])


def with_ends(found: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code, previous code, text) of every token: the words of each text, then one end."""
    code = np.insert(found.code, found.offsets[1:], END)
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets) + 1)
    return code, np.concatenate([[END], code[:-1]])[: len(code)], text


def merged(parts: list[np.ndarray]) -> np.ndarray:
    """One `COUNT` record per pair, in order of the pair."""
    counts = np.concatenate([np.zeros(0, COUNT), *parts])
    counts = counts[np.argsort(counts["pair"])]
    first = np.flatnonzero(np.diff(counts["pair"], prepend=~counts["pair"][:1]))
    out = counts[first]
    if len(out):
        out["n"] = np.add.reduceat(counts["n"], first)
    return out


def counted(parts: Iterable[np.ndarray], most: int = 4_000_000) -> Iterator[np.ndarray]:
    """The `COUNT` records of all parts, merged as far as `most` fit at once."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > most:
            held = [merged(held)]
            if 2 * (size := len(held[0])) > most:
                yield held[0]
                held, size = [], 0
    if held:
        yield merged(held)


def packed(records: np.ndarray, shard: np.ndarray, kind: int) -> pa.RecordBatch:
    """The records as rows of `PACKED_FIELDS`, each for one shard."""
    order = np.argsort(shard, kind="stable")
    records, shard = records[order], shard[order]
    place = np.arange(len(shard)) - np.searchsorted(shard, shard)
    first = np.flatnonzero(place % PACKED == 0)
    ends = (np.append(first, len(records)) * records.itemsize).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(records.tobytes())])
    return pa.record_batch({"shard": shard[first].astype(np.int32), "kind": np.full(len(first), kind, np.int32), "data": data})


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, memoryview]]:
    """(shard, kind, data) of the packed rows; neighbours of one shard and kind come together."""
    for batch in batches:
        shard, kind = batch.column("shard").to_numpy(), batch.column("kind").to_numpy()
        data = batch.column("data").cast(pa.large_binary())
        ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
        new = np.flatnonzero((np.diff(shard, prepend=-1) != 0) | (np.diff(kind, prepend=-1) != 0))
        for a, b in zip(new, np.append(new[1:], len(shard))):
            yield int(shard[a]), int(kind[a]), memoryview(data.buffers()[2])[ends[a] : ends[b]]


def shard_of(codes: np.ndarray, shards: int) -> np.ndarray:
    return (codes.view(np.uint64) % np.uint64(shards)).astype(np.int32)


def find(sorted_codes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The place of each code, or -1."""
    if not len(sorted_codes):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return np.where(sorted_codes[at] == codes, at, -1)


def pair_code(before: np.ndarray, code: np.ndarray) -> np.ndarray:
    return w.mix(before * np.uint64(0xD1342543DE82EF95) + code)


def quantised(counts: np.ndarray, least: float) -> np.ndarray:
    """The counts that a filter whose least count is `least` gives back."""
    return least * 2.0 ** (np.floor(LEVELS * np.log2(np.maximum(counts / least, 1)) + 1e-9) / LEVELS)


class LogFrequencyFilter:
    """Approximate counts of codes: never less than stored, rarely more."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, least: float):
        self.least = least
        level = self.level(counts)
        self.size = max(64, int(level.sum()) * ENTRY_BITS)
        self.bits = np.zeros(self.size, bool)
        for q in range(1, int(level.max(initial=0)) + 1):
            for k in range(HASHES):
                self.bits[self._slot(codes[level >= q], q, k)] = True
        self.bits = np.packbits(self.bits)

    def level(self, counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(LEVELS * np.log2(np.maximum(counts / self.least, 1)) + 1e-9).astype(np.int64)

    def count(self, level: np.ndarray) -> np.ndarray:
        """The least count of each level; 0 for level 0."""
        return np.where(level > 0, self.least * 2.0 ** ((level - 1) / LEVELS), 0.0)

    def _slot(self, codes: np.ndarray, q: int, k: int) -> np.ndarray:
        salt = np.uint64((q * HASHES + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (w.mix(codes + salt) % np.uint64(self.size)).astype(np.int64)

    def levels(self, codes: np.ndarray) -> np.ndarray:
        """Probe each code with 1, 2, ... until one of its bits is missing."""
        out, left, q = np.zeros(len(codes), np.int64), np.arange(len(codes)), 1
        while len(left):
            for k in range(HASHES):
                slot = self._slot(codes[left], q, k)
                left = left[(self.bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1]
            out[left] = q
            q += 1
        return out


@dataclass
class Model:
    """P(word | before) = discounted pair share + what the pairs of `before` leave, by single-word share.

    It holds the frequent words and pairs; the shards have the other pairs.
    """

    total: int
    vocabulary: int
    shards: int
    words: np.ndarray
    counts: np.ndarray
    rest: np.ndarray  # the share that the pairs starting with each word leave
    pairs: LogFrequencyFilter
    discount: float

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (self.total + SMOOTHING * (self.vocabulary + 1))

    def sums(self, tokens: np.ndarray, count: np.ndarray) -> np.ndarray:
        """`SUM` records of `TOKEN` records whose pairs occur `count` times."""
        single = self.base(tokens["n"])
        share = np.maximum(count - self.discount, 0) / np.maximum(tokens["seen"], 1)
        text, at = np.unique(tokens["text"], return_inverse=True)
        out = np.zeros(len(text), SUM)
        out["row_key"], out["n_tokens"] = text, np.bincount(at, minlength=len(text))
        out["n_known"] = np.bincount(at, tokens["n"] > 0, len(text))
        out["base_score"] = np.bincount(at, np.log10(single), len(text))
        out["score"] = np.bincount(at, np.log10(np.minimum(share + tokens["rest"] * single, 1.0)), len(text))
        return out


def pair_shards(docs: DataFrame, shards: int, least: float) -> DataFrame:
    """The pairs of all texts by shard, as packed rows.

    Each shard has a filter of its pairs that occur less than `least` times, the counts of the
    others, and what its pairs say of the words they start with.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for piece in w.pieces(batches):
                code, before, _ = with_ends(w.words(piece.column("text")))
                pair, first, n = np.unique(pair_code(before, code), return_index=True, return_counts=True)
                out = np.empty(len(pair), COUNT)
                out["pair"], out["before"], out["n"] = pair, before[first], n
                yield out

        for counts in counted(parts()):
            yield packed(counts, shard_of(counts["pair"].copy(), shards), TOKENS)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(unpacked(batches), lambda row: row[0]):
            counts = merged(list(counted(np.frombuffer(data, COUNT) for _, _, data in rows)))
            n, often = counts["n"], counts["n"] >= least
            filter = LogFrequencyFilter(counts["pair"][~often], n[~often], 1)
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([FILTER], pa.int32()), pa.array([pickle.dumps(filter)])], ["shard", "kind", "data"])
            yield packed(counts[often], np.full(often.sum(), shard), FREQUENT)
            code, at = np.unique(counts["before"], return_inverse=True)
            words = np.zeros(len(code), WORD)
            words["code"] = w.signed(code)
            stored = np.where(often, quantised(n, least), quantised(n, 1))
            for name, values in {"n": n, "stored": stored, "pairs": None, "once": n == 1, "twice": n == 2}.items():
                words[name] = np.bincount(at, values, len(code))
            yield packed(words, np.full(len(code), shard), WORDS)

    dealt = docs.select("text").mapInArrow(count, PACKED_FIELDS).repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(store, PACKED_FIELDS)


def columns_of(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: np.ascontiguousarray(records[name]) for name in records.dtype.names})


def train(docs: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """Fit the model to all texts of `docs`: what all tasks get, the words (code, n, rest) and the shards."""

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches):
            yield pa.record_batch({"n": [len(w.spans(piece.column("text"))[1]) + piece.num_rows]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, data in unpacked(batches):
            yield columns_of(np.frombuffer(data, WORD))

    total = docs.select("text").mapInArrow(size, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards, least = total // SHARD + 1, max(1.0, total / PAIR_SHARE)
    stored = checkpointed(pair_shards(docs, shards, least))
    sums = stored.where(F.col("kind") == WORDS).mapInArrow(unpack, "code long, n long, stored double, pairs long, once long, twice long")
    # A word occurs as often as a pair starts with it, and as many texts start as end.
    vocabulary = checkpointed(sums.groupBy("code").agg(*[F.sum(c).alias(c) for c in ("n", "stored", "pairs", "once", "twice")]))
    distinct, once, twice = vocabulary.agg(F.count("*"), F.sum("once"), F.sum("twice")).first()
    discount = once / (once + 2 * twice) if once else 0.5
    rest = F.greatest(F.lit(1e-9), F.least(F.lit(1.0), 1 - (F.col("stored") - discount * F.col("pairs")) / F.col("n")))
    vocabulary = vocabulary.select("code", "n", rest.alias("rest"))

    common = vocabulary.where(F.col("n") >= total / WORD_SHARE).toArrow()
    words = common.column("code").to_numpy().view(np.uint64)
    order = np.argsort(words)
    often = [np.frombuffer(data, COUNT) for _, _, data in unpacked(stored.where(F.col("kind") == FREQUENT).toArrow().to_batches())]
    pairs = merged(often)
    counts, rest = (common.column(c).to_numpy()[order] for c in ("n", "rest"))
    return Model(total, distinct, shards, words[order], counts, rest, LogFrequencyFilter(pairs["pair"], pairs["n"], least), discount), vocabulary, stored


def tokens_of(model: Model, piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(token records, code, previous code, places of both in the model) of a piece's texts."""
    code, before, text = with_ends(w.words(piece.column("text")))
    at, history = find(model.words, code), find(model.words, before)
    out = np.zeros(len(code), TOKEN)
    out["text"], out["pair"], out["rest"] = piece.column("row_key").to_numpy()[text], pair_code(before, code), 1
    if len(model.words):
        out["n"] = np.where(at >= 0, model.counts[at], 0)
        out["seen"] = np.where(history >= 0, model.counts[history], 0)
        out["rest"] = np.where(history >= 0, model.rest[history], 1)
    return out, code, before, at, history


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of `docs` (doc_id, text, ...) with a model of the texts that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in the
    training texts), train_tokens, base_score (log10 probability by smoothed single-word
    counts), score (by the whole model).

    A null text counts as empty: one token, the end. A null in `held_out` counts as false.
    Repeated rows are scored alike and each get a row. Other columns are ignored. Without any
    training text all words are unknown. An empty table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.xxhash64("doc_id", "text").alias("row_key"),
    )
    training = rows.where("not held_out")
    model, vocabulary, stored = train(training)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tokens whose words the model holds: sums of those with a frequent pair, and the others for their shards."""
        model = sent.value
        for piece in w.pieces(batches):
            tokens, _, _, at, history = tokens_of(model, piece)
            tokens = tokens[(at >= 0) & (history >= 0)]
            level = model.pairs.levels(tokens["pair"])
            sums = model.sums(tokens[level > 0], model.pairs.count(level[level > 0]))
            yield packed(sums, shard_of(sums["row_key"].copy(), model.shards), SUMS)
            tokens = tokens[level == 0]
            yield packed(tokens, shard_of(tokens["pair"].copy(), model.shards), TOKENS)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other tokens. A word that the model holds has the pair for a code, which no word has."""
        for piece in w.pieces(batches):
            tokens, code, before, at, history = tokens_of(sent.value, piece)
            keep = (at < 0) | (history < 0)
            pair = tokens["pair"]
            codes = {"code": np.where(at < 0, code, pair)[keep], "before": np.where(history < 0, before, pair)[keep], "pair": pair[keep]}
            rest = {name: np.ascontiguousarray(tokens[name][keep]) for name in ("text", "n", "seen", "rest")}
            yield pa.record_batch({name: w.signed(x) for name, x in codes.items()} | rest)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.empty(batch.num_rows, TOKEN)
            for name in TOKEN.names:
                tokens[name] = batch.column(name).to_numpy().view(np.uint64) if name == "pair" else batch.column(name).to_numpy()
            yield packed(tokens, shard_of(tokens["pair"].copy(), sent.value.shards), TOKENS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filter = -1, None
        for shard, kind, data in unpacked(batches):
            if kind == FILTER:
                held, filter = shard, pickle.loads(data)
            elif kind == SUMS:
                yield columns_of(np.frombuffer(data, SUM))
            else:
                tokens = np.frombuffer(data, TOKEN)
                count = filter.count(filter.levels(tokens["pair"])) if held == shard else np.zeros(len(tokens))
                yield columns_of(sent.value.sums(tokens, count))

    texts = rows.select("row_key", "text")
    words = vocabulary.where(F.col("n") < model.total / WORD_SHARE)
    after = words.select("code", F.col("n").alias("word_n"))
    before = words.select(F.col("code").alias("before"), F.col("n").alias("before_n"), F.col("rest").alias("before_rest"))
    others = texts.mapInArrow(rare, "code long, before long, pair long, text long, n long, seen float, rest float")
    others = others.join(after, "code", "left").join(before, "before", "left").select(
        "text", "pair", F.coalesce("word_n", "n").alias("n"),
        F.coalesce("before_n", "seen").cast("float").alias("seen"), F.coalesce("before_rest", "rest").cast("float").alias("rest"),
    )
    asked = texts.mapInArrow(frequent, PACKED_FIELDS).union(others.mapInArrow(pack, PACKED_FIELDS))
    asked = asked.union(stored.where(F.col("kind") == FILTER)).repartition("shard").sortWithinPartitions("shard", "kind")
    names = ("n_tokens", "n_known", "base_score", "score")
    scored = asked.mapInArrow(score, "row_key long, n_tokens long, n_known long, base_score double, score double")
    scored = scored.groupBy("row_key").agg(*[F.sum(c).alias(c) for c in names])
    # Repeated rows share a key, so their sums are those of all copies.
    keyed = rows.groupBy("row_key").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.count("*").alias("copies"))
    each = lambda name: (F.col(name) / F.col("copies")).alias(name)
    whole = lambda name: each(name).cast("long").alias(name)
    return keyed.join(scored, "row_key").select(
        "doc_id", "held_out", whole("n_tokens"), whole("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        each("base_score"), each("score"), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
