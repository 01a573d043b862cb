"""Draws the documents that look most like a target text collection, by importance resampling.

Words and word pairs are hashed into buckets. A bucket's gain is the log ratio of its share in the
target to its share in the corpus, and a document's weight is the mean gain of its features. The
weights come from bit-sliced aggregation: plane j of a document holds one bit per bucket, bit j of
the bucket's count. The gains are bit planes too, in two's complement. Every pair of planes is
intersected with AND, its bits are counted, and the counts are added up by powers of two, so a
weight is an exact sum of integers. Adding noise to the weights makes the highest ones a sample
drawn without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm import texts
from clickpath.llm.ordering import with_running_totals

BUCKETS = 10_000
_PLANE = -(-BUCKETS // 64)  # 64-bit numbers per bit plane
_LONG = 64  # bytes; longer words are hashed one at a time


def _crc_steps() -> np.ndarray:
    """What each low byte adds to a CRC-32 (polynomial 0xEDB88320) as it leaves."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ 0xEDB88320, steps >> 1).astype(np.uint32)
    return steps


_STEPS = _crc_steps()


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of bytes, carried on from the checksums ``before``."""
    state, lengths = ~before, ends - starts
    short = np.flatnonzero((lengths > 0) & (lengths <= _LONG))
    place = 0
    while len(short):
        seen = state[short]
        state[short] = _STEPS[(seen ^ data[starts[short] + place]) & 0xFF] ^ seen >> 8
        place += 1
        short = short[lengths[short] > place]
    for i in np.flatnonzero(lengths > _LONG).tolist():
        state[i] = ~np.uint32(zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(before[i])))
    return ~state


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every feature: each word, and each two consecutive words joined by a space."""
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets, texts.ALPHANUMERIC)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    single = _checksums(data, starts, ends, np.zeros(len(starts), np.uint32))
    head = np.flatnonzero(of[1:] == of[:-1])
    space = np.full(1, ord(" "), np.uint8)
    opened = _checksums(space, np.zeros(len(head), np.int64), np.ones(len(head), np.int64), single[head])
    double = _checksums(data, starts[head + 1], ends[head + 1], opened)
    return np.concatenate([of, of[head]]), np.concatenate([single, double]).astype(np.int64) % BUCKETS


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for _, data, offsets in texts.pieces(batches, 0):
        counts += np.bincount(features(data, offsets)[1], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])


def bucket_counts(frame: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    each = frame.select(F.col("text").cast("string")).mapInArrow(_counted, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in each.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * ln) of each bucket's share in the target to its share in the corpus, both smoothed by one."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _plane(rows: np.ndarray, buckets: np.ndarray, height: int) -> np.ndarray:
    """``height`` bit planes with the bits of the given rows and buckets set; no bit is given twice."""
    plane = np.zeros(height * _PLANE, np.uint64)
    np.add.at(plane, rows * _PLANE + (buckets >> 6), np.uint64(1) << (buckets & 63).astype(np.uint64))
    return plane.reshape(height, _PLANE)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains in two's complement: each bit's value, negative for the highest, and its plane."""
    bits = int(np.abs(gains).max()).bit_length() + 1
    planes = []
    for k in range(bits):
        buckets = np.flatnonzero(gains >> k & 1)
        planes.append((-(1 << k) if k == bits - 1 else 1 << k, _plane(np.zeros_like(buckets), buckets, 1)))
    return planes


def gain_sums(of: np.ndarray, buckets: np.ndarray, n: int, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of the gains of each text's features, from bit planes alone."""
    keys, counts = np.unique(of * BUCKETS + buckets, return_counts=True)
    of, buckets = keys // BUCKETS, keys % BUCKETS
    sums = np.zeros(n, np.int64)
    bit = 0
    while len(counts):
        here = np.flatnonzero(counts >> bit & 1)
        owners, rows = np.unique(of[here], return_inverse=True)  # few texts have bits in the higher planes
        plane = _plane(rows, buckets[here], len(owners))
        for value, gain in gains:
            sums[owners] += (value << bit) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
        bit += 1
        left = counts >> bit > 0
        of, buckets, counts = of[left], buckets[left], counts[left]
    return sums


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and ``rank``; the rank is null if it isn't drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn: those of
    the highest score, which is the weight plus noise made from ``seed`` and the doc_id. Ties go to the
    smaller doc_id. Words are runs of ASCII letters, digits and any other non-ASCII signs, and only
    A-Z are lower-cased. A null or empty text has no features and the weight 0. Rows of a repeated
    doc_id are ranked one by one; a null doc_id counts as the word null and comes first.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    shared = documents.sparkSession.sparkContext.broadcast(gain_planes(gains))

    def weights(_: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        of, buckets = features(data, offsets)
        n = np.bincount(of, minlength=len(offsets) - 1)
        return [pa.array(n), pa.array(gain_sums(of, buckets, len(n), shared.value) // np.maximum(n, 1))]

    weighed = texts.append(documents, "n_features long, weight long", weights, carry=["doc_id"])
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    enough = F.col("n_features") >= 2 * least_words - 1
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))).withColumn("enough", enough)
    placed = with_running_totals(scored, [F.desc("enough"), F.desc("score"), F.asc("doc_id")], {"place": F.lit(1)})
    drawn = placed.filter("enough").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("enough") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
