"""Importance resampling on small made-up rows, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from clickpath.llm import resample

DOCUMENTS = "doc_id long, text string, rank int, weight string"


def features(text: str | None) -> list[int]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def sampled(texts: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    own = {i: features(text) for i, text in texts.items()}
    s, t = (Counter(x for part in parts for x in part) for parts in (own.values(), map(features, target)))
    a, b = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gains = [math.floor(1000 * math.log((t[i] + 1) * a / ((s[i] + 1) * b))) for i in range(10_000)]
    rows = {}
    for i, parts in own.items():
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gains[x] for x in parts) // len(parts) if parts else 0
        rows[i] = (len(parts), weight, weight + math.floor(-1000 * math.log(-math.log(draw))))
    enough = sorted((i for i, row in rows.items() if row[0] >= 39), key=lambda i: (-rows[i][2], i))
    ranks = dict(zip(enough[: 25 * len(enough) // 100], range(1, len(enough) + 1)))
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def made_up() -> list[str | None]:
    draw = random.Random(3)
    words = ["Alpha", "beta", "béta", "x9", "文字", "🎉", "ZETA", "w" * 65, "v" * 64, *map(str, range(40))]
    rows = [" ,.\n"[i % 4].join(draw.choices(words, k=i)) for i in range(90)]
    return [*rows, None, "", " . ", "the " * 70_000, "a" * 100_000, rows[50], rows[50], "\x00\x7f{k}"]


def test_sample_equals_plain_python(spark):
    rows, target = dict(enumerate(made_up())), ["alpha beta 7 8 9", None, "", "zeta 3 " * 30]
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in rows.items()], DOCUMENTS)
    found = resample.importance_sample(table, spark.createDataFrame([(x,) for x in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == sampled(rows, target)


def test_empty_tables_and_rows_without_id(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert resample.importance_sample(none, none).isEmpty()
    rows = [(None, "one " * 30, 1, "x"), (1, "two " * 30, 1, "x"), (1, "two " * 30, 1, "x"), (2, "three", 1, "x")]
    found = resample.importance_sample(spark.createDataFrame(rows, DOCUMENTS), none, percent=100).collect()
    assert sorted(row.rank or 0 for row in found) == [0, 1, 2, 3]


def test_bit_planes_add_up_exactly():
    draw = np.random.default_rng(2)
    gains = draw.integers(-9000, 9000, resample.BUCKETS)
    of, buckets = draw.integers(0, 7, 50_000), (draw.pareto(0.5, 50_000) * 10).astype(np.int64) % resample.BUCKETS
    found = resample.gain_sums(of, buckets, 8, resample.gain_planes(gains))
    assert found.tolist() == [int(gains[buckets[of == i]].sum()) for i in range(8)]
