"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Documents are sets of word shingles. Texts with equal sets form one class; classes that
share a band of their signatures are candidates, and a candidate pair is a link only if
the Jaccard similarity of the two full sets reaches the threshold. Linked classes are
grouped by union-find.

No bucket is ever paired with itself. In a pass a few members of every bucket, its hubs,
are compared with the members that are not yet in the same component, and then leave the
bucket; buckets within one component are dropped. A large group of near copies thus costs
one comparison per member. What the first pass leaves open are mostly texts that share a
common passage and little else. They are dealt to new buckets by their rarest shingles,
of which two similar sets must share one, so such texts part without being compared. The
passes go on until no bucket is left, so no candidate is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from clickpath.llm import texts
from clickpath.llm.membership import within
from clickpath.session import fresh_folder

SLOTS = 128  # a power of two
BAND_ROWS = 4  # 32 bands of 4: a pair of similarity 0.8 is missed with probability 5e-8
HUBS = 256  # members of a bucket compared per pass, after a first pass with one

_SET_BYTES = 6  # of each shingle's hash when full sets are compared


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, in one array, and where each set begins."""
    starts, ends, first = texts.word_spans(data, offsets, texts.NOT_SPACE)
    hashes = texts.word_hashes(data, starts, ends)
    counts = np.diff(first)
    rolled = np.zeros(len(hashes), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(words):
            rolled[: len(hashes) - k] += hashes[k:] * np.uint64(2 * k + 0x1003F)
        rolled = texts.mix(rolled)
        sets = []
        for begin, n in zip(first[:-1].tolist(), counts.tolist(), strict=True):
            if n >= words:
                sets.append(np.unique(rolled[begin : begin + n - words + 1]))
            elif n:
                place = np.arange(n, dtype=np.uint64) * np.uint64(2) + np.uint64(0x2003F)
                sets.append(texts.mix((hashes[begin : begin + n] * place).sum(keepdims=True) + np.uint64(n)))
            else:
                sets.append(hashes[:0])
    return np.concatenate([hashes[:0], *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def super_minhash(elements: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One signature row per set; empty sets keep the largest value in every slot.

    In round j an element offers the value j + fraction to the j-th slot of its own
    permutation, so over all rounds it reaches each slot once and with distinct ranks.
    A set is finished as soon as no slot can still fall: after about three rounds for a
    set of a few hundred elements.
    """
    n = len(offsets) - 1
    signature = np.full((n, slots), np.iinfo(np.uint64).max, np.uint64)
    flat_signature = signature.reshape(-1)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    seeds = texts.mix(elements + np.uint64(0x5851F42D4C957F2D))
    offset, step = seeds & np.uint64(slots - 1), (seeds >> np.uint64(20)) | np.uint64(1)
    for j in range(slots):
        if not len(elements):
            break
        rank = np.uint64(j)
        value = (rank << np.uint64(32)) | (texts.mix(elements + rank * np.uint64(0xD1342543DE82EF95)) >> np.uint64(32))
        slot = ((offset + step * rank) & np.uint64(slots - 1)).astype(np.int64)
        np.minimum.at(flat_signature, owner * slots + slot, value)
        left = np.unique(owner)
        done = np.zeros(n, bool)
        done[left] = signature[left].max(axis=1) < np.uint64(j + 1) << np.uint64(32)
        keep = ~done[owner]
        elements, owner, offset, step = elements[keep], owner[keep], offset[keep], step[keep]
    return signature


def _fingerprints(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each text's set size, an order-free key of its set, and the hashes of its signature's bands."""
    with np.errstate(over="ignore"):
        for rows, data, offsets in texts.pieces(batches):
            elements, begins = shingle_sets(data, offsets, words)
            signature = super_minhash(elements, begins)
            bands = signature.reshape(len(signature), -1, BAND_ROWS)
            mixed = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
            for k in range(BAND_ROWS):
                mixed = texts.mix(mixed * np.uint64(31) + bands[:, :, k])
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(texts.mix(elements + np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
            low, high = ((s[begins[1:]] - s[begins[:-1]]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(begins)),
                    pa.array(low),
                    pa.array(high),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(mixed) + 1) * mixed.shape[1], pa.int32()), pa.array(mixed.reshape(-1).view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "low", "high", "bands"],
            )


def _packed_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in texts.pieces(batches):
        elements, begins = shingle_sets(data, offsets, words)
        packed = np.ascontiguousarray(elements.view(np.uint8).reshape(-1, 8)[:, :_SET_BYTES])
        sets = [packed[a:b].tobytes() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], names=["node", "elements"])


def _unpacked(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // _SET_BYTES, 8), np.uint8)
    whole[:, :_SET_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _SET_BYTES)
    return whole.view(np.uint64).reshape(-1)


def _confirmed(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("a_elements"), batch.column("b_elements"), strict=True):
            both = np.concatenate([_unpacked(a.as_py()), _unpacked(b.as_py())])
            union = len(np.unique(both))
            keep.append(100 * (len(both) - union) >= percent * union)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _written(frame: DataFrame, folder: str) -> DataFrame:
    """The frame, computed once into a folder of its own below ``folder``."""
    path = f"{folder}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a partition's links: each node with the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 50_000):
        part = nodes[i : i + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array([root(x) for x in part], pa.int64()), pa.array(part, pa.int64())], names=["a", "b"])


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Each partition first shrinks its links to a forest. Then every node's links move to its
    smallest neighbour until each node has one link, to the smallest node it reaches.
    """
    links = _written(links.select("a", "b").mapInArrow(_forest, "a long, b long"), folder)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = (
            both.join(nearest, "a").select(F.col("least").alias("a"), "b")
            .union(nearest.select(F.col("least").alias("a"), F.col("a").alias("b")))
            .filter("a < b").distinct()
        )
        moved = _written(moved, folder)
        # Done when every node is either below one other or above others.
        ends = moved.select(F.col("b").alias("node"), F.lit(1).alias("below")).union(moved.select("a", F.lit(0)).distinct())
        links = moved
        if ends.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1").isEmpty():
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())


def _exploded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [_unpacked(x.as_py()).view(np.int64) for x in batch.column("elements")]
        ends = np.cumsum([0, *map(len, sets)])
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))], names=["node", "elements"])


def _rare_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members' nodes in buckets by their rarest shingles, as many as a similar pair must meet in.

    The order of shingles is from rare to frequent. Of a set of n elements, a similar set holds at
    least ``percent`` / 100 * n, so it holds one of the first n - that + 1. Where the other set is
    as large or larger, both share still more, and fewer first elements do: ``leads`` is true for those.
    Elements of one set alone take their places without a bucket. If a bucket's element is the first
    that a pair has in common, they share at most what follows it; that bounds the size of a similar
    partner, the ``reach``.
    """
    nodes = members.select("node", "n", "component").distinct()
    elements = sets.join(nodes, "node", "left_semi").mapInArrow(_exploded, "node long, elements array<long>").select("node", F.explode("elements").alias("bucket"))
    frequency = elements.groupBy("bucket").agg(F.count("*").alias("sets")).filter("sets > 1")
    by_node = Window.partitionBy("node")
    return (
        elements.join(frequency, "bucket").join(nodes, "node")
        .withColumn("place", F.row_number().over(by_node.orderBy("sets", "bucket")) + F.col("n") - F.count("*").over(by_node))
        .withColumn("reach", (F.col("n") - F.col("place") + 1) * (100 + percent) / percent - F.col("n"))
        .filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
        .withColumn("leads", F.col("place") <= F.col("n") - F.ceil(F.col("n") * (2 * percent) / (100 + percent)) + 1)
        .select("bucket", "node", "n", "component", F.struct(F.col("n").alias("rank"), "node").alias("turn"), "leads", "reach")
    )


def _unsettled(members: DataFrame, folder: str) -> DataFrame:
    """The members that a coming hub of their bucket can reach, of buckets that hold more than one component.

    What is known of each bucket is written before the members are joined with it. Its grouping then
    has no part in the join, so Spark can split a large bucket among tasks.
    """
    ahead = _written(members.filter("leads").groupBy("bucket").agg(F.min("turn.rank").alias("next")), folder)
    members = members.join(ahead, "bucket").filter("leads or reach >= next").drop("next")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max("leads").alias("leads"))
    mixed = _written(mixed.filter("leads and least < most").select("bucket"), folder)
    return members.join(mixed, "bucket")


def _compared(members: DataFrame, sets: DataFrame, hubs: int, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The links between each bucket's next ``hubs`` leading members and those after them, and the members still to compare."""
    order = Window.partitionBy("bucket").orderBy("turn")
    hub = members.filter("leads").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= hubs)
    hub = hub.select("bucket", F.col("node").alias("a"), F.col("n").alias("a_n"), F.col("component").alias("a_component"), F.col("turn").alias("a_turn"), F.col("reach").alias("a_reach"))
    hub = _written(hub, folder)
    fits = (F.col("turn") > F.col("a_turn")) & (F.col("component") != F.col("a_component")) & (F.col("n") <= F.col("a_reach")) & (F.col("a_n") <= F.col("reach"))
    links = (
        members.join(hub, "bucket").filter(fits).select("a", F.col("node").alias("b")).distinct()
        .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("b_elements")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("elements").alias("a_elements")), "a")
        .select("a", "b", "a_elements", "b_elements").mapInArrow(partial(_confirmed, percent=percent), "a long, b long")
    )
    last = _written(hub.groupBy("bucket").agg(F.max("a_turn").alias("last")), folder)
    return links, members.join(last, "bucket").filter("turn > last").drop("last")


def _components(documents: DataFrame, classes: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """``(node, component)`` of all classes that are linked with another one."""
    placed = classes.select(F.explode("bands").alias("bucket"), "node", "n")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    placed = _written(placed.join(shared, "bucket"), folder)
    # The texts nearest to the others of their groups meet the most; they come first as hubs.
    met = placed.groupBy("node").agg(F.sum("members").alias("met"))
    members = placed.join(met, "node").select("bucket", "node", "n", F.col("node").alias("component"), F.struct((-F.col("met")).alias("rank"), "node").alias("turn"), F.lit(True).alias("leads"), (F.col("n") * 100 / percent).alias("reach"))
    members = _written(members, folder)
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    packed = within(documents, wanted).mapInArrow(partial(_packed_sets, words=words), "node long, elements binary")
    sets = _written(packed.dropDuplicates(["node"]), folder)
    links, rest = _compared(members, sets, 1, percent, folder)
    labels = connected_components(links, folder)
    first = True
    while True:
        known = rest.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        members = _unsettled(_written(known, folder), folder)
        members = _written(_unsettled(_written(_rare_buckets(members, sets, percent), folder), folder) if first else members, folder)
        if members.isEmpty():
            return labels
        first = False
        links, rest = _compared(members, sets, HUBS, percent, folder)
        links = links.union(labels.select(F.col("component").alias("a"), F.col("node").alias("b")).filter("a < b"))
        labels = connected_components(links, folder)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count, component and whether it is the one to keep.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links, itself included) and ``kept``. Two documents are linked when their sets of distinct
    lower-cased ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    A text of fewer words is one shingle. A null, empty or blank text has no shingles, and a row
    without a doc_id can't be named by others; both stand alone and are kept. Repeated rows
    each get their row. If different texts carry one doc_id, links are confirmed on one of them.
    """
    spark: SparkSession = documents.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = T._parse_datatype_string("doc_id long, n_shingles long, low long, high long, bands array<long>")
    prints = _written(source.mapInArrow(partial(_fingerprints, words=shingle_words), schema), folder)
    filled = prints.filter("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("low", "high").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    classes = _written(classes, folder)
    components = _components(source, classes, shingle_words, percent, folder)
    named = classes.select("low", "high", "node").join(components, "node", "left").select("low", "high", F.coalesce("component", "node").alias("component"))
    linked = filled.select("doc_id", "n_shingles", "low", "high").join(named, ["low", "high"]).select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    alone = prints.filter("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
