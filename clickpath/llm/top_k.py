"""Exact top-k search by inner product, accumulated term at a time.

Vectors are rounded to integers and seen as sparse rows of weighted terms (dimensions). Queries
and candidates are dealt into blocks of bounded size; for each pair of blocks, every term of the
queries adds its weighted postings into a dense array of scores, from which the best are selected.
The blocks' best are merged per query. Every candidate is scored, so the result is exact.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 16384  # rows, about
CANDIDATE_BLOCK = 8192
_AT_ONCE = 64  # queries whose scores are held at a time


def _matrix(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """The ids in order, and the term weights of their vectors."""
    table = table.sort_by("id")
    return table["id"].to_numpy(), [np.array(v, np.int64) for v in table["weights"].to_pylist()]


def _block_best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids, query_rows = _matrix(queries)
    ids, rows = _matrix(candidates)
    found: list[list[np.ndarray]] = [[], [], []]
    if len(query_ids) and len(ids):
        terms = max(map(len, [*query_rows, *rows]))
        weights = np.zeros((terms, len(ids)), np.int64)
        for i, row in enumerate(rows):
            weights[: len(row), i] = row
        postings = []
        for weight in weights:
            place = np.flatnonzero(weight)
            postings.append((slice(None) if len(place) > len(ids) // 2 else place, weight if len(place) > len(ids) // 2 else weight[place]))
        for first in range(0, len(query_ids), _AT_ONCE):
            for query, row in zip(query_ids[first : first + _AT_ONCE], query_rows[first : first + _AT_ONCE], strict=True):
                scores = np.zeros(len(ids), np.int64)
                for term in np.flatnonzero(row):
                    place, weight = postings[term]
                    scores[place] += row[term] * weight
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    least = np.partition(scores[others], len(others) - k)[len(others) - k]
                    above = others[scores[others] > least]
                    level = others[scores[others] == least][: k - len(above)]  # ids are in order
                    others = np.concatenate([above, level])
                found[0].append(np.full(len(others), query))
                found[1].append(ids[others])
                found[2].append(scores[others])
    columns = [np.concatenate([np.zeros(0, np.int64), *part]) for part in found]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns), strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` candidates of the highest inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; components become floor(``scale`` * x). Ties go to the
    smaller vec_id. Rows with a null id, a null vector, or a null or non-finite component take no
    part. A query is never its own candidate, nor is another row of its id. A shorter vector counts as ending in zeros.
    """

    def blocks(frame: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        weights = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
        usable = frame.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        count = max(1, math.ceil(usable.count() / rows))
        return usable.select(F.col("vec_id").cast("long").alias("id"), weights.alias("weights"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name)), count

    asked, query_blocks = blocks(queries, QUERY_BLOCK, "q")
    given, candidate_blocks = blocks(vectors, CANDIDATE_BLOCK, "c")
    asked = asked.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))).select("id", "weights", "q", F.col("c").cast("long"))
    given = given.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select("id", "weights", F.col("q").cast("long"), "c")
    pairs = asked.groupBy("q", "c").cogroup(given.groupBy("q", "c"))
    best = pairs.applyInArrow(partial(_block_best, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
