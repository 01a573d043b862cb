"""Toxic documents by a string-kernel support vector machine on Nyström landmarks.

Words are compared by the subsequences of letters that they share, with a decay for every
letter skipped, so ``idi-ot`` and ``i.d.i.o.t`` stay close to the word they hide. A few
landmark words span the kernel's feature space; a linear SVM separates insults in it. A
document's score is that of its worst word, turned into a probability.

The model is fitted on a bounded sample of labelled texts. Everything it needs to score is a
few kilobytes, so scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm import texts

SAMPLE_ROWS = 1200  # labelled texts of each class that the model is fitted on, at most
LANDMARKS = 36
SUBSEQUENCE = 3  # letters
DECAY = 0.6  # per letter spanned
CLEAN = -1.0
LONGEST = 24  # letters compared at once; longer words are scored in overlapping parts
REMEMBERED = 200_000  # words whose values a task keeps for its next texts; some 20 MB

_ALPHANUMERIC = np.array([chr(i).isalnum() or chr(i) == "^" for i in range(128)])
_SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


def words_of(text: str) -> set[str]:
    """The distinct lower-cased words; letters written apart (``i d i o t``) count as one word."""
    text = _SPACED_OUT.sub(lambda m: m[0].replace(" ", ""), text.lower())
    words = set(text.split())
    for word in [w for w in words if len(w) > LONGEST]:
        words.discard(word)
        words.update(word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return words


def _letters(words: list[str]) -> np.ndarray:
    width = max(map(len, words), default=1)
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _anchored(words: list[str]) -> np.ndarray:
    """The letters with a mark before the first, which lets word beginnings match as such.

    Signs become 0, which matches nothing: they only widen the gap between letters.
    """
    letters = _letters([f"^{w}" for w in words])
    return np.where((letters < 128) & ~_ALPHANUMERIC[np.minimum(letters, 127)], 0, letters)


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Decayed count of common subsequences; the letter arrays broadcast but for their last axis."""
    shape = np.broadcast_shapes(left.shape[:-1], right.shape[:-1])
    m, n = left.shape[-1], right.shape[-1]
    inner = [[None] * (n + 1) for _ in range(SUBSEQUENCE)]
    total = np.zeros(shape, np.float32)
    for i in range(m):
        running: list = [None] * SUBSEQUENCE
        above = [row[:] for row in inner]
        for j in range(n):
            same = ((left[..., i] == right[..., j]) & (left[..., i] != 0)).astype(np.float32) * np.float32(DECAY * DECAY)
            for k in range(SUBSEQUENCE):
                so_far = same if k == 0 else (None if above[k][j] is None else same * above[k][j])
                if k == SUBSEQUENCE - 1:
                    if so_far is not None:
                        total += so_far
                    continue
                if so_far is not None:
                    running[k] = so_far if running[k] is None else running[k] * np.float32(DECAY) + so_far
                elif running[k] is not None:
                    running[k] = running[k] * np.float32(DECAY)
                if running[k] is not None:
                    inner[k + 1][j + 1] = running[k] if above[k + 1][j + 1] is None else above[k + 1][j + 1] * np.float32(DECAY) + running[k]
    return total


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity from 0 to 1 of each word and landmark; words of fewer letters than a subsequence have 0."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    marks = _anchored(landmarks)
    own = np.sqrt(_shared(marks, marks))
    by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
    for first in range(0, len(words), 4096):
        part = by_length[first : first + 4096]
        letters = _anchored([words[i] for i in part])
        norm = np.sqrt(_shared(letters, letters))[:, None] * own
        out[part] = _shared(letters[:, None, :], marks[None, :, :]) / np.where(norm > 0, norm, 1)
    return out


def _letter_bits(words: list[str]) -> np.ndarray:
    """Each word's letters as a set of 64 bits."""
    letters = _letters(words)
    return np.bitwise_or.reduce(np.where(letters > 0, np.uint64(1) << (letters % 64).astype(np.uint64), np.uint64(0)), axis=1)


def comparable(words: list[str], insults: list[str]) -> np.ndarray:
    """Whether a word holds four fifths of the letters of an insult. Others can't hide one and need no kernel."""
    bits = _letter_bits(words)
    found = np.zeros(len(words), bool)
    for insult in _letter_bits(insults):
        found |= np.bitwise_count(bits & insult) * 5 >= 4 * int(np.bitwise_count(insult))
    return found


@dataclass
class ToxicityModel:
    """Landmark words, the SVM's weights on the kernel with them, and the map to a probability."""

    insults: list[str]
    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margins(self, words: list[str]) -> np.ndarray:
        """The SVM's value of each word, at least that of a word on the clean side's margin."""
        out = np.full(len(words), CLEAN, np.float32)
        if self.insults and words:
            near = np.flatnonzero(comparable(words, self.insults))
            if len(near):
                out[near] = np.maximum(kernel([words[i] for i in near], self.landmarks) @ self.weights + np.float32(self.bias), CLEAN)
        return out

    def worst(self, documents: list[set[str]], known: dict[str, float]) -> np.ndarray:
        """The value of each document's worst word. ``known`` gains the values of all words, so later texts need new words only."""
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set().union(*documents).difference(known))
        known.update(zip(new, self.margins(new).tolist(), strict=True))
        return np.array([max(map(known.__getitem__, words), default=CLEAN) for words in documents])

    def scores(self, documents: list[set[str]], known: dict[str, float] | None = None) -> np.ndarray:
        worst = self.worst(documents, {} if known is None else known)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.intercept, -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Squared-hinge linear SVM by Newton steps on the rows inside the margin; the last weight is the bias."""
    x = np.c_[x, np.ones(len(x))].astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], weight[inside]
        new = np.linalg.solve((a * c[:, None]).T @ a + penalty * np.eye(len(w)), (a * c[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2
    return w


def _disguised(word: str) -> list[str]:
    """The word with signs put between its letters."""
    middle = len(word) // 2
    return [word, ".".join(word), "*".join(word), f"{word[:middle]}-{word[middle:]}", f"{word[:2]}_{word[2:]}"]


def _insults(bad: list[set[str]], good: list[set[str]]) -> list[str]:
    """Words and word stems that between them mark the toxic texts, the most telling first.

    First come single words that are telling on their own. Each next one is judged by the texts that those before it leave unexplained, so a stem
    stands for all its endings and rare insults get their turn.
    """
    units = lambda words: {sys.intern(u) for w in words for u in (w, w[:4], w[:5], w[:6]) if len(u) > SUBSEQUENCE}
    left, in_good = [units(d) for d in bad], Counter(u for d in good for u in units(d))
    in_bad = Counter(w for d in bad for w in d if len(w) > SUBSEQUENCE)
    telling = {w: n * math.log((n + 0.1) / (len(bad) + 1) * (len(good) + 1) / (in_good[w] + 0.5)) for w, n in in_bad.items() if n >= 3}
    strongest = max(telling.values(), default=0.0)
    found = sorted((w for w, e in telling.items() if e >= max(strongest / 5, 5)), key=lambda w: (-telling[w], w))[: LANDMARKS // 3]
    left = [d for d in left if d.isdisjoint(found)]
    while len(found) < LANDMARKS * 2 // 3:
        in_left = Counter(u for d in left for u in d)
        evidence = {u: n * math.log((n + 0.1) / (len(bad) + 1) * (len(good) + 1) / (in_good[u] + 0.5)) for u, n in in_left.items() if n >= 3}
        best = max(evidence, key=lambda u: (evidence[u], len(u), u), default=None)
        if best is None or evidence[best] < max(strongest / 30, 5):
            break
        strongest = max(strongest, evidence[best])
        found.append(best)
        left = [d for d in left if best not in d]
    return found


def fit(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """A model of the words that set toxic texts apart. Without toxic or clean texts every score is one half or below."""
    bad, good = [words_of(t) for t in toxic], [words_of(t) for t in clean]
    in_bad, in_good = Counter(w for d in bad for w in d), Counter(w for d in good for w in d)
    insults = _insults(bad, good)
    if not insults:
        return ToxicityModel([], [], np.zeros(0), 0.0, 0.0, math.log((len(bad) + 0.5) / (len(bad) + len(good) + 1)))
    frequent = [w for w, _ in in_good.most_common(200) if len(w) >= SUBSEQUENCE and w not in insults]
    landmarks = insults + frequent[: len(insults) // 2]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    stems = tuple(insults)
    positive = [w for w in in_bad if w.startswith(stems) and in_bad[w] * (len(good) + 1) > 4 * in_good[w] * (len(bad) + 1)]
    positive = sorted(positive, key=lambda w: (-in_bad[w], w))[:2000] + [form for w in insults for form in _disguised(w)]
    taken = set(positive)
    known = [w for w, _ in in_good.most_common(200_000) if w not in taken]
    known = [w for w, near in zip(known, comparable(known, insults), strict=True) if near] or frequent
    clean_marks = kernel(known, landmarks) @ whiten
    bad_marks = kernel(positive, landmarks) @ whiten
    chosen = np.arange(min(2000, len(known)))
    for _ in range(3):  # clean words nearest to the insults join the training set
        x = np.r_[bad_marks, clean_marks[chosen]]
        y = np.r_[np.ones(len(positive)), -np.ones(len(chosen))]
        w = _svm(x, y, np.where(y > 0, 1 / len(positive), 1 / len(chosen)) * 100)
        chosen = np.union1d(chosen, np.argsort(-(clean_marks @ w[:-1]))[:1000])
    model = ToxicityModel(insults, landmarks, (whiten @ w[:-1]).astype(np.float32), float(w[-1]), 1.0, 0.0)
    margin = model.worst([*bad[:1500], *good[:1500]], {})
    label = np.r_[np.ones(min(1500, len(bad))), np.zeros(min(1500, len(good)))]
    return _calibrated(model, margin, label, len(bad), len(good))


def _calibrated(model: ToxicityModel, margin: np.ndarray, label: np.ndarray, n_bad: int, n_good: int) -> ToxicityModel:
    """Logistic map from the worst word's margin to the probability of the label."""
    a, b = 1.0, 0.0
    weight = np.where(label > 0, n_bad / max(label.sum(), 1), n_good / max((1 - label).sum(), 1))
    x = np.c_[margin, np.ones(len(margin))]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ [a, b], -30, 30)))
        slope = x.T @ (weight * (label - p)) - 1e-2 * np.array([a, b])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        a, b = a + step[0], b + step[1]
    model.slope, model.intercept = float(max(a, 0)), float(b)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from up to ``rows`` labelled documents of each class, drawn by a hash of doc_id.

    ``labels`` has doc_id and toxic (1 or 0; null is left out). The class shares of all labels
    set the base rate. Only the drawn ids are broadcast, so the documents are not shuffled.
    """
    labels = labels.select("doc_id", "toxic").filter("toxic in (0, 1) and doc_id is not null")
    counts = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    drawn = None
    for toxic in (0, 1):
        part = labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        drawn = part if drawn is None else drawn.union(part)
    found = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id").select("toxic", "text").toLocalIterator()
    split: dict[int, list[str]] = {0: [], 1: []}
    for row in found:
        split[row.toxic].append(row.text)
    model = fit(split[1], split[0])
    # The sample is balanced, the labels are not.
    shift = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)) - math.log((len(split[1]) + 1) / (len(split[0]) + 1))
    model.intercept += shift
    return model


def toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3, carry: list[str] | None = None) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A null or empty text has the score of a text without suspicious words. Every row is scored by
    its whole text; columns named score or predicted are replaced.
    """

    known: dict[str, float] = {}  # each task fills its own

    def work(rows: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        scores = model.scores([words_of(t or "") for t in rows.to_pylist()], known)
        return [pa.array(scores, pa.float64()), pa.array(scores >= threshold).cast(pa.int32())]

    return texts.append(documents, "score double, predicted int", work, carry)
