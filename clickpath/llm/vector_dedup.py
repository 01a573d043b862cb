"""Near-duplicate vectors of one label, found by an epsilon grid order join.

Two vectors of a cosine of at least the threshold are, at unit length, at most epsilon apart. A grid
of cells of that width is laid on the leading principal dimensions, and the vectors are sorted by
label and cell and cut into blocks. Intervals of blocks are joined recursively: a pair of intervals
whose cells are more than one apart in any dimension holds no link and is left out with all its
parts. Inside a task the two blocks of a pair are halved and skipped in the same way, and what is
left is compared in full, so no link is lost.

A pair of blocks returns how many links each vector has, and which vectors it connects, but no
pairs; a large group of near copies costs one row per vector and pair of blocks. Equal vectors are
compared as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.near_dedup import connected_components
from clickpath.llm.ordering import with_running_totals
from clickpath.session import fresh_folder

LEADING = 6  # principal dimensions of the grid
SAMPLE = 4096  # vectors from which the dimensions are taken; they affect the speed, not the result
BLOCK_BITS = 11  # 2048 vectors in a block
FAN = 16  # intervals that make up the next larger one
_LEAF = 256  # vectors compared at once


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors at unit length, one per row; a shorter one ends in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths(), np.int64)
    out = np.zeros((len(lengths), max(1, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)  # so that no square overflows or vanishes
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _principal(vectors: DataFrame) -> np.ndarray:
    """The leading principal dimensions of a sample of the vectors, one per column."""
    sample = vectors.select("embedding", F.xxhash64("node").alias("draw")).orderBy("draw").limit(SAMPLE).toArrow()
    if not len(sample):
        return np.zeros((1, LEADING))
    rows = unit_rows(sample["embedding"])
    _, found = np.linalg.eigh(np.cov(rows, rowvar=False).reshape(rows.shape[1], -1)) if len(rows) > 1 else (None, np.eye(rows.shape[1]))
    out = np.zeros((len(found), LEADING))
    out[:, : min(LEADING, len(found))] = found[:, ::-1][:, :LEADING]
    return out


def _cells(batches: Iterable[pa.RecordBatch], dimensions: np.ndarray, width: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = unit_rows(batch.column("embedding"))
        shared = min(rows.shape[1], len(dimensions))
        cells = np.floor(rows[:, :shared] @ dimensions[:shared] / width).astype(np.int32)
        cells = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * LEADING, pa.int32()), pa.array(cells.reshape(-1)))
        yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cells"])


def _far(a_low: Column, a_high: Column, b_low: Column, b_high: Column) -> Column:
    """Whether two intervals' labels differ, or their cells are more than one apart in some dimension."""
    apart = [(a_low["label"] > b_high["label"]) | (b_low["label"] > a_high["label"])]
    apart += [(a_low[f"c{i}"] > b_high[f"c{i}"] + 1) | (b_low[f"c{i}"] > a_high[f"c{i}"] + 1) for i in range(LEADING)]
    return F.array_max(F.array(*apart))


def _near_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    """The pairs of block numbers ``a`` <= ``b`` that may hold links, from larger intervals down to blocks."""
    levels = [blocks]
    extremes = [*(F.struct(*(op(F.col(side)[name]).alias(name) for name in ("label", *(f"c{i}" for i in range(LEADING))))).alias(side) for side, op in (("low", F.min), ("high", F.max)))]
    size = (blocks.agg(F.max("number")).first()[0] or 0) + 1
    while size > 1:
        size = -(-size // FAN)
        levels.append(levels[-1].groupBy(F.floor(F.col("number") / FAN).alias("number")).agg(*extremes))
    pairs = levels[-1].select(F.col("number").alias("a"), F.col("number").alias("b"))
    for level, intervals in enumerate(reversed(levels[:-1])):
        parts = F.sequence(F.lit(0), F.lit(FAN - 1))
        pairs = pairs.withColumn("i", F.explode(parts)).withColumn("j", F.explode(parts)).select((F.col("a") * FAN + F.col("i")).alias("a"), (F.col("b") * FAN + F.col("j")).alias("b")).filter("a <= b")
        for side in ("a", "b"):
            pairs = pairs.join(intervals.select(F.col("number").alias(side), F.col("low").alias(f"{side}_low"), F.col("high").alias(f"{side}_high")), side)
        pairs = pairs.filter(~_far(*(F.col(f"{side}_{end}") for side in ("a", "b") for end in ("low", "high")))).select("a", "b")
        pairs.write.parquet(f"{folder}/pairs-{level}")
        pairs = pairs.sparkSession.read.schema(pairs.schema).parquet(f"{folder}/pairs-{level}")
    return pairs


def _united(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches, once the rows ``a`` and ``b`` are linked."""
    while len(a := a[apart := roots[a] != roots[b]]):
        b = b[apart]
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (further := roots[roots] != roots).any():
            roots[further] = roots[roots[further]]
    return roots


def _joined(rows: pa.Table, threshold: float) -> pa.Table:
    """Each linked vector's number of links across a pair of blocks, and the smallest vector that it reaches there."""
    rows = rows.sort_by("place")
    units, labels, nodes, copies = unit_rows(rows["embedding"]), *(rows[name].to_numpy() for name in ("label", "node", "copies"))
    corners = np.column_stack([labels, np.stack(rows["cells"].to_numpy())])
    first = int((rows["number"].to_numpy() == rows["a"][0].as_py()).sum())
    same = first == len(rows)
    links, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    reach = np.r_[0, np.ones(LEADING, np.int64)]
    open_ = [(0, first, 0, first) if same else (0, first, first, len(rows))]
    while open_:
        i, i_end, j, j_end = open_.pop()
        one, other = corners[i:i_end], corners[j:j_end]
        if not len(one) or not len(other) or (one.min(0) > other.max(0) + reach).any() or (other.min(0) > one.max(0) + reach).any():
            continue
        if max(len(one), len(other)) > _LEAF:
            middle, j_middle = (i + i_end) // 2, (j + j_end) // 2
            halves = [(i, middle, j, j_middle), (i, middle, j_middle, j_end), (middle, i_end, j_middle, j_end)]
            open_ += halves if i == j else [*halves, (middle, i_end, j, j_middle)]
            continue
        near = (units[i:i_end] @ units[j:j_end].T >= threshold) & (labels[i:i_end, None] == labels[j:j_end])
        if i == j:
            near = np.triu(near, 1)
        a, b = np.nonzero(near)
        if len(a):
            links[i:i_end] += near @ copies[j:j_end]
            links[j:j_end] += copies[i:i_end] @ near
            roots = _united(roots, a + i, b + j)
    linked = np.flatnonzero(links)
    # Rows stand in the order of the grid; the smallest vector of each group is named instead of its first row.
    least = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(least, roots, nodes)
    return pa.table({"node": nodes[linked], "links": links[linked], "reached": least[roots[linked]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Each vector's number of links, its component and whether it is the one to keep.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Two vectors are linked if their labels are
    equal and their cosine is at least ``threshold``. Columns: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest vec_id reachable, itself included) and ``kept``.

    A vector that is null, empty, all zeros or holds a null or non-finite component, and a row without
    a label or vec_id, are linked with nothing and kept. A shorter vector counts as ending in zeros.
    Repeated rows count as vectors of their own and each get their row.
    """
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "vectors")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False))
    same = kept(given.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "classes")

    width = float(np.sqrt(2 - 2 * threshold)) * (1 + 1e-9) + 1e-9
    schema = "label long, embedding array<double>, node long, copies long, cells array<int>"
    celled = same.mapInArrow(partial(_cells, dimensions=_principal(same), width=width), schema)
    order = ["label", "cells", "node"]
    placed = celled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = kept(placed.withColumn("block", F.shiftright("place", BLOCK_BITS)), "placed")

    corner = [F.col("label"), *(F.col("cells")[i].alias(f"c{i}") for i in range(LEADING))]
    sides = [F.struct(*(op(c).alias(name) for c, name in zip(corner, ("label", *(f"c{i}" for i in range(LEADING))), strict=True))).alias(side) for side, op in (("low", F.min), ("high", F.max))]
    blocks = with_running_totals(placed.groupBy("block").agg(*sides), [F.col("block")], {"number": F.lit(1)})
    blocks = kept(blocks.withColumn("number", F.col("number") - 1), "blocks")
    pairs = _near_blocks(blocks.select("number", "low", "high"), folder)
    members = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("number"))
    rows = members.join(blocks.select("number", "block"), "number").join(placed, "block").drop("block")
    found = kept(rows.groupBy("a", "b").applyInArrow(lambda rows: _joined(rows, threshold), "node long, links long, reached long"), "found")

    components = connected_components(found.filter("reached < node").select(F.col("reached").alias("a"), F.col("node").alias("b")), folder)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    own = F.coalesce(F.col("links"), F.lit(0)) + F.col("copies") - 1
    grouped = same.join(links, "node", "left").join(components, "node", "left").select("label", "embedding", own.alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = given.filter(usable).join(kept(grouped, "grouped"), ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = given.filter(~usable).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
