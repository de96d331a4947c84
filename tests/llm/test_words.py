import random

import numpy as np
import pyarrow as pa

from tokenlens.llm import words as w


def random_text(rng):
    return "".join(rng.choice(["a", "B", "é", " ", "\n", "\x0b", "word", " ", "\x1c", "Zz"]) for _ in range(rng.randrange(40)))


def test_words_match_a_plain_split():
    rng = random.Random(1)
    texts = [random_text(rng) for _ in range(300)] + [None, "", " ", "x"]
    got = w.words(pa.array(texts)[5:])
    codes = {}
    for i, text in enumerate(texts[5:]):
        plain = [x.lower() if x.isascii() else bytes(w.LOWER[list(x)]) for x in (text or "").encode().split()]
        own = slice(got.offsets[i], got.offsets[i + 1])
        assert [bytes(w.LOWER[got.data[a:b]]) for a, b in zip(got.start[own], got.end[own])] == plain
        for word, code in zip(plain, got.code[own].tolist()):
            assert codes.setdefault(word, code) == code
    assert len(set(codes.values())) == len(codes)


def test_pieces_hold_every_row_once():
    batch = pa.record_batch({"text": ["x" * n for n in (5, w.PIECE + 9, 0, 3)] + [None], "n": range(5)})
    got = list(w.pieces([batch]))
    assert [x for b in got for x in b.column("n").to_pylist()] == list(range(5)) and len(got) > 1


def test_ngrams_inside_texts():
    got = w.words(pa.array(["a b c", "d", "b c a b"]))
    grams, keep = w.ngrams(got.code, 2), w.whole(got.offsets, 2, len(got.code))
    assert keep.tolist() == [True, True, False, False, True, True, True]
    assert grams[1] == grams[4] and grams[0] == grams[6] and len(np.unique(grams[keep])) == 3
