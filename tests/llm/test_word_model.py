"""The perplexity of whole texts against an interpolated modified Kneser-Ney model in plain Python."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from clickpath.llm import quality, texts
from tests.llm.test_corpus_operators import documents, prose


def half(text: str) -> int:
    """The half of the trusted texts that a text belongs to."""
    data, offsets = texts.flat(pa.array([text]))
    starts, ends, _ = texts.word_spans(data, offsets, texts.NOT_SPACE)
    return int(texts.word_hashes(data, starts, ends).min() >> np.uint64(3) & np.uint64(1))


def discounts(counts: collections.Counter) -> list[float]:
    """Discounts of n-grams seen once, twice and more often, by their usual estimate."""
    n1, n2, n3, n4 = (sum(n == k for n in counts.values()) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return [0.5] * 3
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * after / now, 0.05), k) for k, now, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


class WordModel:
    """Counts of both halves; each n-gram begins with the number of its half."""

    def __init__(self, trusted: list[str]):
        three = collections.Counter()
        for text in trusted:
            words = ["<s>", "<s>", *text.split(), "</s>"]
            three.update((half(text), *words[i : i + 3]) for i in range(len(words) - 2))
        two = collections.Counter((h, v, w) for h, _, v, w in three)
        self.orders = [collections.Counter((h, w) for h, _, w in two), two, three]
        self.discounts = [discounts(counts) for counts in self.orders]

    def share(self, gram: tuple, order: int) -> tuple[float, float]:
        """The discounted share of an n-gram after its context, and what is left for shorter ones."""
        counts, off = self.orders[order], self.discounts[order]
        after = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not after:
            return 0.0, 1.0
        cut = lambda n: off[min(n, 3) - 1]
        n = counts[gram]
        return (n - cut(n) if n else 0.0) / sum(after), sum(map(cut, after)) / sum(after)

    def bits(self, h: int, u: str, v: str, w: str, spelt: float) -> float:
        """The cost of a word after two others; ``spelt`` bits are added if the half doesn't know it."""
        own, left = self.share((h, w), 0)
        known = (h, w) in self.orders[0]
        chance = own if known else left
        for order, gram in ((1, (h, v, w)), (2, (h, u, v, w))):
            own, left = self.share(gram, order)
            chance = own + left * chance
        return -math.log2(chance) + (0 if known else spelt)


def spelling_bits(table: np.ndarray, text: str) -> list[float]:
    """The cost of each byte after the three before it."""
    classes = [quality._BLANK] * 3 + [int(quality.CLASSES[byte]) for byte in text.encode()]
    codes = (sum(c * quality.ALPHABET ** (3 - i) for i, c in enumerate(classes[at : at + 4])) for at in range(len(classes) - 3))
    return [-float(table[code]) for code in codes]


@pytest.mark.parametrize("bucket_bytes", [quality.BUCKET_BYTES, 200])
def test_perplexity_equals_a_plain_model(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(quality, "BUCKET_BYTES", bucket_bytes)  # the small ones split the n-grams of frequent words
    trusted = [prose(seed, random.Random(seed).randrange(3, 40)) for seed in range(40)]
    rows = [*trusted[:10], trusted[0], "unheard words koo balon", "ba", "balon balon balon balon", prose(99, 50), "文字 balo naïve"]
    frame = documents(spark, trusted)
    spelling, (words, unknown) = quality.train(frame), quality.count_words(frame)
    found = {row.doc_id: row for row in quality.perplexity(documents(spark, rows), spelling, words, unknown).collect()}
    model = WordModel(trusted)
    for i, text in enumerate(rows):
        other, bytes_, at, bits = 1 - half(text), spelling_bits(spelling, text), 0, 0.0
        history = ["<s>", "<s>"]
        for word in text.split():
            upto = at + len(word.encode()) + 1  # with the blank that follows
            bits += model.bits(other, *history, word, sum(bytes_[at:upto]))
            history, at = [history[1], word], upto
        bits += model.bits(other, *history, "</s>", 0.0)
        assert found[i].perplexity == pytest.approx(2 ** (bits / len(text.encode())), rel=1e-3), text
        assert found[i].spelling == pytest.approx(2 ** (sum(bytes_) / len(text.encode())), rel=1e-3)
