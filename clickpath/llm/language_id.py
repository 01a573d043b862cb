"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a context tree: how often each byte followed each history of up to three
bytes in its training text. A byte's probability comes from the longest history known to the
language, escaping to shorter ones where the byte is new. With the statistics frozen, these
probabilities are fixed, so they are laid out once as a table of code lengths. A text belongs to
the language that would code it in the fewest bits.
"""

from __future__ import annotations

import regex as re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm import texts

ORDER = 3
ALPHABET = 64  # the most frequent bytes of the training text; the rest share symbol 0
SAMPLE_ROWS = 400  # training texts per language, at most
PARTS = 16  # parts of a language that are ranked by themselves first

_LETTER = re.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Bits of each symbol after each known history, for every language."""

    languages: list[str]
    symbols: np.ndarray
    row: np.ndarray  # of ``bits``, by history
    bits: np.ndarray  # row, symbol, language

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        symbols = self.symbols[data]
        history = texts.histories(symbols, offsets, ORDER, ALPHABET, int(self.symbols[32]))
        return texts.text_sums(self.bits[self.row[history], symbols], offsets)


def fit(samples: dict[str, list[str]]) -> LanguageModel:
    """A model of the languages' sample texts."""
    languages = sorted(samples)
    flat = [texts.flat(pa.array([t.lower() for t in samples[name]], pa.string())) for name in languages]
    totals = sum((np.bincount(data, minlength=256) for data, _ in flat), np.zeros(256, np.int64))
    totals[32] = totals.sum() + 1  # the blank always has a symbol of its own
    symbols = np.zeros(256, np.int32)
    symbols[np.argsort(-totals, kind="stable")[: ALPHABET - 1]] = np.arange(1, ALPHABET)
    coded = []
    for data, offsets in flat:
        own = symbols[data]
        coded.append((texts.histories(own, offsets, ORDER, ALPHABET, int(symbols[32])), own))
    known = np.unique(np.concatenate([h for h, _ in coded] or [np.zeros(0, np.int32)]))
    shorter = ALPHABET ** (ORDER - 1)
    # Histories that no language knows use the row of the history without its first byte.
    row = np.tile(np.arange(shorter, dtype=np.int32), ALPHABET)
    row[known] = shorter + np.arange(len(known))
    bits = np.zeros((shorter + len(known), ALPHABET, len(languages)), np.float32)
    for k, (history, own) in enumerate(coded):
        table = np.full((1, ALPHABET), 1 / ALPHABET)
        for order in range(ORDER + 1):
            size = ALPHABET**order
            if order < ORDER:
                place, lower = history % size, np.tile(table, (size // len(table), 1))
                rows = size
            else:
                place, lower = np.searchsorted(known, history), table[known % shorter]
                rows = len(known)
            counts = np.bincount(place * ALPHABET + own, minlength=rows * ALPHABET).reshape(rows, ALPHABET)
            kinds = (counts > 0).sum(axis=1, keepdims=True)
            whole = np.maximum(counts.sum(axis=1, keepdims=True) + kinds, 1)
            escape = np.where(kinds > 0, kinds / whole, 1.0)
            if order == ORDER:
                bits[:shorter, :, k] = -np.log2(table)
            table = counts / whole + escape * lower
        bits[shorter:, :, k] = -np.log2(table)
    return LanguageModel(languages, symbols, row, bits)


def fit_languages(documents: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of each ``lang`` from up to ``rows`` of its texts, drawn by a hash of doc_id.

    Rows with a null lang, text or doc_id are left out. Only the drawn ids are broadcast.
    """
    usable = documents.filter("lang is not null and text is not null and doc_id is not null")
    # The first rows of each part of a language hold those of the whole, so that no task ranks what all scans found.
    drawn = usable.select("lang", "doc_id", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        drawn = drawn.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= rows).drop("place")
    drawn = drawn.select("doc_id").distinct()
    samples: dict[str, list[str]] = {}
    for row in usable.select("doc_id", "lang", "text").join(F.broadcast(drawn), "doc_id").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text)
    return fit(samples)


def languages(documents: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """The documents with ``lang_pred`` and its probability ``score``, judged by their whole texts.

    A null text, one without any letter, and every text under a model without languages is ``und`` with
    score 0. Ties go to the language first in order. Columns named like the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(rows: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        model = shared.value
        plain = [t or "" for t in rows.to_pylist()]
        lettered = np.array([_LETTER.search(t) is not None for t in plain]) & bool(model.languages)
        if not lettered.any():
            return [pa.array(["und"] * len(plain)), pa.array(np.zeros(len(plain)))]
        lengths = model.code_lengths(*texts.flat(pa.array([t.lower() for t in plain], pa.string())))
        best = lengths.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
        names = np.where(lettered, np.array(model.languages, object)[best], "und")
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))]

    return texts.append(documents, "lang_pred string, score double", work, carry)
