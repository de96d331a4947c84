"""A quality classifier that learns by co-training on two views of a document.

One classifier sees the text, the other the page's metadata (source, language, length and
layout). Each is fitted on labelled documents. In every round each scores a pool of
unlabelled ones and hands those it is surest of to the other, as if they were labelled. In the
end both are calibrated on held-out labels, combined, and applied to all documents.

The labelled sample and the pool are bounded parameters; all documents are scored in full.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlens.llm import words as w

#: Words are told apart by this many bits of their codes, within the features of the text view.
WORD_BITS = 20
#: Beginnings of words are features too, for what inflection makes rare; so many bytes of each.
PREFIX = 6
#: Features from here on aren't wordings and are always used.
OTHERS = 2 << WORD_BITS
#: A word is a feature if it occurs in so many sample texts, and if the likelihood ratio says so
#: clearly that it is more frequent in bad texts than in good ones.
LEAST_TEXTS, LEAST_EVIDENCE = 3, 7.0
#: Labelled rows are dealt into so many parts for calibration.
FOLDS = 4
#: Rows of features that the driver turns into a view in one step.
ROWS_AT_ONCE = 1000
SHAPES = 8
LANGUAGES = SOURCES = 64


@dataclass
class View:
    """Sparse features of some documents: (document, feature, value)."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    rows: int


def letters_only(texts: pa.Array) -> pa.Array:
    """The texts in lower case with everything but letters turned into blanks."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    letter = np.full(256, 32, np.uint8)
    letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = w.LOWER[[*range(65, 91), *range(97, 123), *range(128, 256)]]
    buffers = [None, pa.py_buffer((offsets - offsets[0]).copy()), pa.py_buffer(letter[data])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def text_view(texts: pa.Array) -> View:
    """Which words a text holds, and the shape of its writing."""
    found, n = w.words(letters_only(texts)), len(texts)
    prefix = np.zeros(len(found.code), np.uint64)
    for k in range(PREFIX):
        at = found.start + k
        prefix = (prefix << np.uint64(8)) | np.where(at < found.end, found.data[np.minimum(at, len(found.data) - 1)], 0).astype(np.uint64)
    codes = np.concatenate([found.code >> np.uint64(64 - WORD_BITS), (w.mix(prefix) >> np.uint64(64 - WORD_BITS)) + np.uint64(1 << WORD_BITS)])
    key = np.unique((np.tile(found.row, 2).astype(np.uint64) << np.uint64(32)) | codes)
    row, word = (key >> np.uint64(32)).astype(np.int64), (key & np.uint64((1 << 32) - 1)).astype(np.int64)

    data, start, end, offsets, begin = w.spans(texts)
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[begin])
    size, per_text = np.maximum(np.diff(begin), 1), np.diff(offsets)
    upper = (data >= 65) & (data <= 90)
    marks = (data < 128) & ~upper & ~((data >= 97) & (data <= 122)) & ~w.SPACE[data]
    # Words that repeat the one before: empty and one-word texts have none.
    whole = w.words(texts)
    repeat = np.concatenate([[False], whole.code[1:] == whole.code[:-1]])[: len(whole.code)]
    repeats = np.diff(np.concatenate([[0], np.cumsum(repeat)])[offsets]) / np.maximum(per_text, 1)
    distinct = np.bincount(row[word < 1 << WORD_BITS], minlength=n) / np.maximum(per_text, 1)
    symbols = total(marks & (data != 46) & (data != 44)) / size
    shapes = [np.ones(n), total(upper) / size > 0.3, symbols > 0.05, np.minimum(10 * symbols, 2), repeats > 0.2, distinct < 0.3, per_text < 5, np.log1p(per_text) / 10]
    rows = np.concatenate([row, np.tile(np.arange(n), SHAPES)])
    features = np.concatenate([word, OTHERS + np.repeat(np.arange(SHAPES), n)])
    return View(rows, features, np.concatenate([np.ones(len(row)), *shapes]).astype(float), n)


def metadata_view(source: pa.Array, lang: pa.Array, texts: pa.Array) -> View:
    """Source, language, length class and number of lines; nothing of the wording."""
    n = len(source)
    slot = lambda column, size: (w.mix(_codes(column)) % np.uint64(size)).astype(np.int64)
    data, *_, begin = w.spans(texts)
    size = np.diff(begin)
    lines = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[begin])
    length = np.minimum(np.log2(size + 1), 31).astype(np.int64)
    density = np.minimum(np.log2(size / (lines + 1) + 1), 31).astype(np.int64)
    columns = [np.zeros(n, np.int64), 1 + slot(source, SOURCES), 65 + slot(lang, LANGUAGES), 129 + length, 161 + density]
    return View(np.tile(np.arange(n), 5), OTHERS + np.concatenate(columns), np.ones(5 * n), n)


def with_features(rows: DataFrame) -> DataFrame:
    """(good, text_words, text_others, text_values, metadata_others, metadata_values) of rows with text, source, lang and good.

    Wordings all have the value 1, so only other features come with one.
    """

    def lists(view: View, *columns: np.ndarray) -> list[pa.Array]:
        order = np.argsort(view.row, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(view.row, minlength=view.rows))]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, x[order]) for x in columns]

    def others(view: View) -> list[pa.Array]:
        return lists(view, view.feature.astype(np.int32), view.value.astype(np.float32))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches):
            text, source, lang = (piece.column(c) for c in ("text", "source", "lang"))
            view = text_view(text)
            words, shapes = (View(view.row[k], view.feature[k], view.value[k], view.rows) for k in (view.feature < OTHERS, view.feature >= OTHERS))
            columns = [piece.column("good"), *lists(words, words.feature.astype(np.int32)), *others(shapes), *others(metadata_view(source, lang, text))]
            yield pa.record_batch(columns, ["good", "text_words", "text_others", "text_values", "metadata_others", "metadata_values"])

    numbers = "text_words array<int>, text_others array<int>, text_values array<float>, metadata_others array<int>, metadata_values array<float>"
    return rows.select("text", "source", "lang", "good").mapInArrow(make, f"good int, {numbers}")


def views_of(tables: list[pa.Table]) -> tuple[list[View], list[View]]:
    """Both views of the rows that with_features gives, in parts; wordings of too few texts are left out."""
    total = sum(map(len, tables))

    def parts(*names: str) -> Iterator[tuple[np.ndarray, ...]]:
        """(row, values of each column), so many rows at once that no step needs copies of all entries."""
        start = 0
        for table in tables:
            for columns in table.select(names).to_batches(max_chunksize=ROWS_AT_ONCE):
                row = np.arange(start, start + len(columns), dtype=np.int32)
                start += len(columns)
                yield np.repeat(row, columns[0].value_lengths().to_numpy(zero_copy_only=False)), *(c.flatten().to_numpy() for c in columns)

    texts = np.zeros(OTHERS, np.int32)
    for _, word in parts("text_words"):
        np.add.at(texts, word, 1)
    common, one = texts >= LEAST_TEXTS, np.ones(1, np.float32)
    words = [View(row[common[word]], word[common[word]], np.broadcast_to(one, common[word].sum()), total) for row, word in parts("text_words")]
    shapes, metadata = ([View(*columns, total) for columns in parts(f"{name}_others", f"{name}_values")] for name in ("text", "metadata"))
    return words + shapes, metadata


def _codes(column: pa.Array) -> np.ndarray:
    """A code for each value as a whole."""
    encoded = column.dictionary_encode("encode")
    values = [(v or "").encode() for v in encoded.dictionary.to_pylist()]
    codes = np.array([int.from_bytes(v[-8:], "little") + len(v) for v in values], np.uint64)
    return codes[encoded.indices.to_numpy()]


@dataclass
class Classifier:
    """A logistic model over the features it was fitted on, and its calibration."""

    features: np.ndarray
    weight: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def margin(self, view: View) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.features, view.feature), len(self.features) - 1)
        known = self.features[at] == view.feature
        return np.bincount(view.row[known], self.weight[at[known]] * view.value[known], view.rows)

    def log_odds(self, view: View) -> np.ndarray:
        return self.scale * self.margin(view) + self.shift


def logistic(row, column, value, rows, columns, y, importance, penalty=0.03, steps=300) -> np.ndarray:
    """Weights of a logistic model, by gradient steps scaled to each feature's own curvature."""
    weight, speed = np.zeros(columns), np.zeros(columns)
    curve = np.bincount(column, value**2 * importance[row], columns) / 4 + penalty
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weight[column] * value, rows), -30, 30)))
        gradient = np.bincount(column, value * ((p - y) * importance)[row], columns) + penalty * weight
        speed = 0.9 * speed - 0.1 * gradient / curve
        weight += speed
    return weight


def evidence(bad: np.ndarray, texts: np.ndarray, all_bad: float, all_texts: int) -> np.ndarray:
    """The log-likelihood ratio of words that `bad` of the bad texts hold, and `texts` of all.

    0 for words that are no more frequent in bad texts.
    """
    out = np.zeros(len(texts))
    for held, of in ((bad, all_bad), (texts - bad, all_texts - all_bad)):
        for seen, share in ((held, texts / all_texts), (of - held, 1 - texts / all_texts)):
            out += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(of * share, 1e-9)), 0)
    return np.where(bad * all_texts > texts * all_bad, out, 0)


def fit(view: list[View], rows: np.ndarray, y: np.ndarray, total: int) -> Classifier:
    """Fit on the given ones of all `total` rows; both classes weigh the same."""
    place = np.full(total, -1, np.int32)
    place[rows] = np.arange(len(rows))
    size = max((int(part.feature.max(initial=0)) for part in view), default=0) + 1
    texts, bad = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for part in view:
        row = place[part.row]
        feature, row = part.feature[row >= 0], row[row >= 0]
        texts += np.bincount(feature, minlength=size)
        bad += np.bincount(feature[(y == 0)[row]], minlength=size)
    features = np.flatnonzero(texts)
    texts, bad = texts[features], bad[features]
    kept = (texts >= LEAST_TEXTS) & ((features >= OTHERS) | (evidence(bad, texts, (1 - y).sum(), len(y)) > LEAST_EVIDENCE))
    if not kept.any():
        return Classifier(np.zeros(1, np.int64), np.zeros(1))
    number = np.full(size, -1, np.int32)
    number[features[kept]] = np.arange(kept.sum())
    used = []
    for part in view:
        row, column = place[part.row], number[part.feature]
        use = (row >= 0) & (column >= 0)
        used.append((row[use], column[use], part.value[use]))
    row, column, value = map(np.concatenate, zip(*used))
    importance = np.where(y > 0, len(y) / max(2 * y.sum(), 1), len(y) / max(2 * (1 - y).sum(), 1))
    return Classifier(features[kept], logistic(row, column, value, len(rows), int(kept.sum()), y, importance))


def margins(model: Classifier, view: list[View], total: int) -> np.ndarray:
    """The margin of each of the `total` rows."""
    out = np.zeros(total)
    for part in view:
        out += model.margin(part)
    return out


def calibration(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The scale and shift with which margins are log odds on these rows (Platt)."""
    n = len(margin)
    design = np.concatenate([np.arange(n), np.arange(n)]), np.repeat([0, 1], n), np.concatenate([margin, np.ones(n)])
    scale, shift = logistic(*design, n, 2, y, np.ones(n), 0.1, 400)
    return max(scale, 0.0), shift


@dataclass
class CoTrained:
    text: Classifier
    metadata: Classifier
    prior: float  # log odds of a good document
    threshold: float  # log odds from which a document is kept

    def log_odds(self, texts: View, metadata: View) -> np.ndarray:
        """Both views as independent evidence: their log odds add up, less the prior counted twice."""
        return self.text.log_odds(texts) + self.metadata.log_odds(metadata) - self.prior


def train(labelled: pa.Table, pool: pa.Table, rounds: int, share: float) -> CoTrained:
    """`labelled` and `pool` are made by with_features; in `labelled`, good is 0 or 1."""
    views = views_of([labelled, pool])
    n, good, rows = len(labelled), labelled.column("good").to_numpy().astype(float), len(labelled) + len(pool)
    del labelled, pool  # the views hold what is needed of them
    tested = np.arange(n) % FOLDS == 0
    lessons = [(np.flatnonzero(~tested), good[~tested])] * 2
    new: tuple[list, list] = ([], [])  # what each view has been taught by the other
    open_rows = np.arange(n, rows)
    for _ in range(rounds):
        if not len(open_rows):
            break
        taken = np.zeros(rows, bool)
        for own, other in ((0, 1), (1, 0)):
            model = fit(views[own], *lessons[own], rows)
            margin = margins(model, views[own], rows)
            scale, shift = calibration(margin[:n][tested], good[tested])
            odds = (scale * margin + shift)[open_rows]
            order = np.argsort(odds)
            most = int(share * len(open_rows)) + 1
            # Only what is at least 95% sure by calibrated odds is passed on.
            bad, fine = order[:most][odds[order[:most]] < -3], order[::-1][:most][odds[order[::-1][:most]] > 3]
            new[other].append((np.concatenate([open_rows[bad], open_rows[fine]]), np.repeat([0.0, 1.0], [len(bad), len(fine)])))
            taken[new[other][-1][0]] = True
        lessons = [tuple(map(np.concatenate, zip(lesson, more[-1]))) for lesson, more in zip(lessons, new)]
        open_rows = open_rows[~taken[open_rows]]

    # In the end all labels teach. Calibration and threshold come from models that haven't seen the row.
    fold, models, odds = np.arange(n) % FOLDS, [], []
    for view, more in zip(views, new):
        taught = [np.concatenate([x[k] for x in more]) if more else np.zeros(0, int) for k in (0, 1)]
        learn = lambda own: fit(view, np.concatenate([own, taught[0]]), np.concatenate([good[own], taught[1]]), rows)
        margin = np.zeros(n)
        for k in range(FOLDS):
            margin[fold == k] = margins(learn(np.flatnonzero(fold != k)), view, rows)[:n][fold == k]
        model = learn(np.arange(n))
        model.scale, model.shift = calibration(margin, good)
        models.append(model)
        odds.append(model.scale * margin + model.shift)
    base = np.clip(good.mean() if n else 0.5, 0.01, 0.99)
    prior = float(np.log(base / (1 - base)))
    return CoTrained(*models, prior, best_threshold(odds[0] + odds[1] - prior, good))


def best_threshold(odds: np.ndarray, good: np.ndarray) -> float:
    """The middle of the best cut by balanced accuracy; 0 if only one class is there."""
    if not 0 < good.sum() < len(good):
        return 0.0
    order = np.argsort(odds)
    odds, good = odds[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(1 - good)]) / (1 - good).sum()
    cut = int(np.argmax(caught - lost))
    return float((odds[max(cut - 1, 0)] + odds[min(cut, len(odds) - 1)]) / 2)


def sampled(docs: DataFrame, most: int) -> DataFrame:
    """At most `most` rows, the same ones each time: those with the least hash of doc_id and text."""
    return docs.orderBy(F.xxhash64("doc_id", "text"), "doc_id").limit(most)


def give_memory_back() -> None:
    """Return freed memory to the system; the C library may keep it for the rest of the session."""
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def fit_documents(docs: DataFrame, labels: DataFrame, good: Column, sample: int = 6_000, pool: int = 6_000, rounds: int = 3) -> CoTrained:
    """Fit on `sample` labelled documents at most and a pool of `pool` unlabelled ones.

    `labels` has doc_id and the columns that `good` is made of. A null verdict is no label;
    equal doc_ids count once, as bad if any label says so. Tasks turn the chosen texts into
    features; the driver gets those alone. Other columns of `docs` are ignored.
    """
    docs = docs.select("doc_id", "text", "source", "lang")
    ids = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(good.cast("int")).alias("good")).where("good is not null")
    # Choose ids first: only the chosen texts move.
    chance = F.xxhash64("doc_id", F.lit(5))
    known = ids.orderBy(chance).limit(sample)
    others = docs.select("doc_id").join(ids, "doc_id", "left_anti").where("doc_id is not null").orderBy(chance).limit(pool)
    labelled = with_features(docs.join(F.broadcast(known), "doc_id").orderBy(chance))
    unknown = docs.join(F.broadcast(others), "doc_id").withColumn("good", F.lit(None).cast("int"))
    model = train(labelled.toArrow(), with_features(unknown).toArrow(), rounds, 0.1)
    give_memory_back()
    return model


def score_documents(docs: DataFrame, model: CoTrained) -> DataFrame:
    """`docs` with `score` (the chance of being good, from 0 to 1) and `keep`.

    Nulls in text, source or lang count as empty; such rows are scored too. Columns named score
    or keep are replaced. Repeated rows are scored alike. An empty table gives no rows.
    """
    others = docs.drop("score", "keep")
    names = others.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches):
            text, source, lang = (piece.column(c) for c in ("text", "source", "lang"))
            odds = sent.value.log_odds(text_view(text), metadata_view(source, lang, text))
            new = {"score": 1 / (1 + np.exp(-np.clip(odds, -500, 500))), "keep": odds >= sent.value.threshold}
            yield pa.record_batch({c: piece.column(c) for c in names} | {k: pa.array(v) for k, v in new.items()})

    fields = others.select("*", F.lit(0.0).alias("score"), F.lit(True).alias("keep")).schema
    return others.mapInArrow(apply, fields)
