"""Audits how the sources of a language differ in their words.

The vocabulary of all languages is one minimal acyclic transducer, built from the sorted terms: equal
endings share their states, and a term's path adds up to its ordinal, its place among all terms. The
texts are then streamed through it to count each source's terms by ordinal. Ordinals follow the order
of the terms, so ties are settled by them, and only the terms that are reported are spelt out again.

A vocabulary that is too large for one transducer is cut into several, each for a range of terms and
each with a pass of its own over the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm import texts
from clickpath.llm.ordering import with_running_totals
from clickpath.session import fresh_folder

BLOCK_BYTES = 32 << 20  # of terms in one transducer
SCALE = 1_000_000_000  # shares of a source's words are measured in parts of this
_TALLY = 1 << 21  # counts that a task gathers before it adds them up
_CHUNK = 4096  # terms for which sources are compared at once
_SOURCES = 256  # sources on either side of a comparison

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Transducer:
    """Edges sorted by ``state * 256 + byte``, the state each leads to, and what it adds to the ordinal."""

    edges: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    final: np.ndarray
    root: int

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending order."""
        known: dict[tuple, int] = {}  # what follows a state, to its number
        sizes: list[int] = []  # terms that a state can still end in
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
        previous = b""

        def close(depth: int) -> None:
            """Numbers the open states below ``depth``; none of them can get another edge."""
            while len(path) > depth:
                (final,), edges = path.pop()
                follows = (final, *edges)
                state = known.setdefault(follows, len(known))
                if state == len(sizes):
                    sizes.append(final + sum(sizes[target] for _, target in edges))
                if path:
                    path[-1][1].append((previous[len(path) - 1], state))

        for term in terms:
            shared = len(os.path.commonprefix([previous, term]))
            close(shared + 1)
            path += [([False], []) for _ in term[shared:]]
            path[-1][0][0] = True
            previous = term
        close(0)
        edges, targets, skips, final = [], [], [], []
        for state, (ends, *follows) in enumerate(known):
            final.append(ends)
            skip = int(ends)
            for byte, target in follows:
                edges.append(state * 256 + byte)
                targets.append(target)
                skips.append(skip)
                skip += sizes[target]
        return cls(*(np.array(x, np.int64) for x in (edges, targets, skips)), np.array(final, bool), len(known) - 1)

    def step(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, -1 where there is none, and what the steps add to the ordinals."""
        wanted = np.where(states < 0, -1, states * 256 + labels)
        place = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        found = self.edges[place] == wanted
        return np.where(found, self.targets[place], -1), np.where(found, self.skips[place], 0)

    def ordinals(self, prefixes: list[bytes], of: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The ordinals of terms, each after one of the prefixes; -1 for a term that isn't in the vocabulary."""
        states, found = np.zeros(len(prefixes), np.int64), np.zeros(len(prefixes), np.int64)
        for i, prefix in enumerate(prefixes):
            at = np.array([self.root])
            for byte in prefix:
                at, skip = self.step(at, np.array([byte]))
                found[i] += skip[0]
            states[i] = at[0]
        states, found = states[of], found[of]
        place, open_ = 0, np.flatnonzero(np.diff(offsets) > 0)
        while len(open_):
            states[open_], skips = self.step(states[open_], data[offsets[open_] + place])
            found[open_] += skips
            place += 1
            open_ = open_[(states[open_] >= 0) & (offsets[open_ + 1] - offsets[open_] > place)]
        return np.where((states >= 0) & self.final[states], found, -1)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text and the term number of every word, and the distinct terms."""
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets, LETTERS)
    ends = np.concatenate([[0], np.cumsum(ends - starts)])
    joined = data[LETTERS[data]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined)]).dictionary_encode()
    return np.repeat(np.arange(len(offsets) - 1), np.diff(first)), words.indices.to_numpy().astype(np.int64), words.dictionary


def _numbered(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary.to_pylist()


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language a term occurs."""
    for rows, data, offsets in texts.pieces(batches, size=4 << 20):
        of, codes, terms = _terms(data, offsets)
        langs, names = _numbered(rows.column("lang"))
        once = np.sort(of * len(terms) + codes)
        once = once[np.diff(once, prepend=-1) > 0]
        if len(once):
            keys, n = np.unique(langs[once // len(terms)] * len(terms) + once % len(terms), return_counts=True)
            lang = pa.array(names, pa.string()).take(pa.array(keys // len(terms)))
            yield pa.RecordBatch.from_arrays([lang, terms.take(pa.array(keys % len(terms))).cast(pa.string()), pa.array(n)], names=["lang", "term", "n"])


def _key(lang: Column | str, term: Column | str) -> Column:
    """Sorts like the language and the term, as no term holds the sign between them."""
    return F.encode(F.concat(lang, F.lit("\0"), term), "utf-8")


def vocabulary(documents: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``term``, the term's ``ordinal`` from 0 among those of all languages in order, and its ``block``."""
    counts = documents.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n long")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_documents).select("lang", "term")
    size = F.octet_length(_key("lang", "term"))
    placed = with_running_totals(kept, [_key("lang", "term")], {"place": F.lit(1), "bytes": size})
    return placed.select("lang", "term", (F.col("place") - 1).alias("ordinal"), F.floor((F.col("bytes") - size) / BLOCK_BYTES).alias("block"))


def _built(block: pa.Table) -> pa.Table:
    block = block.sort_by("ordinal")
    made = Transducer.build(block["key"].to_pylist())
    arrays = (made.edges, made.targets, made.skips, made.final)
    return pa.table({"first": [block["ordinal"][0].as_py()], "root": [made.root]} | {name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("edges", "targets", "skips", "final"), arrays, strict=True)})


def transducers(terms: DataFrame) -> Iterator[tuple[int, Transducer]]:
    """Each block's first ordinal and transducer, built by a task and fetched one at a time."""
    folder = fresh_folder(terms.sparkSession, "transducers")
    keyed = terms.select("block", "ordinal", _key("lang", "term").alias("key"))
    schema = "first long, root long, edges binary, targets binary, skips binary, final binary"
    keyed.groupBy("block").applyInArrow(_built, schema).write.parquet(folder)
    built = terms.sparkSession.read.schema(schema).parquet(folder)
    for (first,) in built.select("first").orderBy("first").collect():  # one number per 32 MB of terms
        row = built.filter(F.col("first") == first).first()
        yield first, Transducer(*(np.frombuffer(x, np.int64) for x in (row.edges, row.targets, row.skips)), np.frombuffer(row.final, bool), row.root)


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    keys, n = (np.concatenate(parts) for parts in zip(*counts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def recount(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source of each language uses each kept term: ``lang``, ``source``, ``ordinal``, ``n``."""
    spark, folder = documents.sparkSession, fresh_folder(documents.sparkSession, "recounted")
    schema = "lang string, source string, ordinal long, n long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for first, made in transducers(terms):
        shared = spark.sparkContext.broadcast((first, made))

        def counted(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            first, made = shared.value
            groups: dict[tuple[str, str], int] = {}
            waiting: list[tuple[np.ndarray, np.ndarray]] = []

            def told(keys: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
                names = list(groups)
                for i in range(0, len(keys), 100_000):
                    part = keys[i : i + 100_000]
                    lang, source = (pa.array([name[k] for name in names], pa.string()).take(pa.array(part >> 32)) for k in (0, 1))
                    yield pa.RecordBatch.from_arrays([lang, source, pa.array((part & 0xFFFFFFFF) + first), pa.array(sums[i : i + 100_000])], names=["lang", "source", "ordinal", "n"])

            for rows, data, offsets in texts.pieces(batches):
                of, codes, distinct = _terms(data, offsets)
                langs, lang_names = _numbered(rows.column("lang"))
                sources, source_names = _numbered(rows.column("source"))
                pairs, own = np.unique(langs[of] * len(distinct) + codes, return_inverse=True)
                _, starts, spelt = distinct.take(pa.array(pairs % max(1, len(distinct)))).buffers()
                begins = np.frombuffer(starts, np.int64)[: len(pairs) + 1] if len(pairs) else np.zeros(1, np.int64)
                prefixes = [name.encode() + b"\0" for name in lang_names]
                letters = np.frombuffer(spelt, np.uint8) if spelt is not None else np.zeros(0, np.uint8)
                ordinals = made.ordinals(prefixes, pairs // max(1, len(distinct)), letters, begins)[own]
                numbers = np.array([groups.setdefault((lang_names[a], source_names[b]), len(groups)) for a, b in zip(langs.tolist(), sources.tolist(), strict=True)], np.int64)
                waiting.append(np.unique((numbers[of] << 32 | ordinals)[ordinals >= 0], return_counts=True))
                if sum(len(keys) for keys, _ in waiting) > _TALLY:
                    waiting = [_summed(waiting)]
                    if len(waiting[0][0]) > _TALLY // 2:
                        yield from told(*waiting.pop())
            if waiting:
                yield from told(*_summed(waiting))

        counts = documents.select("lang", "source", "text").mapInArrow(counted, schema)
        counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")).write.mode("append").parquet(folder)
        shared.unpersist()
    return spark.read.schema(schema).parquet(folder)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)) in whole numbers."""
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"), (total + 2 * terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q)) in whole numbers."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compared(groups: pa.Table, counts: pa.Table) -> pa.Table:
    """The distances of all pairs from two blocks of sources, summed up over a chunk of terms."""
    numbers, place = np.unique(groups["group"].to_numpy(), return_index=True)
    base, side = groups["base"].to_numpy()[place], groups["side"].to_numpy()[place]
    first, second, terms = (groups[name][0].as_py() for name in ("a", "b", "terms"))
    seen, column = np.unique(counts["ordinal"].to_numpy(), return_inverse=True)
    shares = np.repeat(base[:, None], len(seen) + 1, axis=1)  # the last column stands for the terms that none of them uses
    shares[np.searchsorted(numbers, counts["group"].to_numpy()), column] = counts["share"].to_numpy()
    times = np.r_[np.ones(len(seen), np.int64), terms - len(seen)]
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
    for i in np.flatnonzero(side == first).tolist():
        others = np.flatnonzero((side == second) & ((np.arange(len(side)) > i) | (first != second)))
        sums = ((shares[others] - shares[i]) ** 2 // (shares[others] + shares[i])) @ times
        one = np.full(len(others), numbers[i])
        for to, part in zip(found, ([one, numbers[others]], [numbers[others], one], [sums, sums]), strict=True):
            to += part
    return pa.table(dict(zip(("one", "other", "value"), map(np.concatenate, found), strict=True)))


def _source_distances(groups: DataFrame, used: DataFrame, terms: DataFrame) -> DataFrame:
    """``one``, ``other`` and their distance ``value`` for every two sources of a language, either way round."""
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / _SOURCES).alias("blocks"))
    sides = groups.join(blocks, "lang").withColumn("side", F.pmod(F.xxhash64("source"), F.col("blocks")))
    meetings = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("side", k).alias("a"), F.greatest("side", k).alias("b"))))
    met = sides.withColumn("meeting", meetings).select("*", "meeting.*")
    chunk = F.floor(F.col("ordinal") / _CHUNK).alias("chunk")
    # A language without terms still has its pairs of sources.
    chunks = terms.groupBy("lang", chunk).agg(F.count("*").alias("terms")).union(groups.select("lang", F.lit(-1), F.lit(0)).distinct())
    left = met.join(chunks.withColumnRenamed("terms", "in chunk"), "lang").select("lang", "chunk", "a", "b", "group", "side", "base", F.col("in chunk").alias("terms"))
    right = used.select("group", "ordinal", "share", chunk).join(met.select("group", *(F.col(name).alias(name) for name in ("lang", "a", "b"))), "group")
    keys = ["lang", "chunk", "a", "b"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compared, "one long, other long, value long")
    return found.groupBy("one", "other").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them off.

    A language's vocabulary are the terms in at least ``least_documents`` of its documents: runs of
    letters and other non-ASCII signs, A-Z lower-cased. A term's share of a source is measured in
    parts of 10^9, smoothed by two, and two shares p and q are floor((p - q)^2 / (p + q)) apart.

    Rows are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part "pair" has every
    other source of the language as an item, with the distance summed over the vocabulary. Part
    "term" has the ``top`` terms that the source uses more than its language does. Each part is
    ranked by falling value, then by item. A null text, lang or source counts as empty. A source
    without terms has its pairs only, and the only source of a language has none.
    """
    spark, folder = documents.sparkSession, fresh_folder(documents.sparkSession, "divergence")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    documents = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = kept(vocabulary(documents, least_documents), "terms")
    counts = recount(documents, terms)
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "terms"])
    base = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    groups = kept(groups.select("lang", "source", "total", "terms", base.alias("base"), F.monotonically_increasing_id().alias("group")), "groups")
    used = counts.join(groups, ["lang", "source"]).select("lang", "group", "ordinal", "n", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))
    used = kept(used, "used")

    pairs = _source_distances(groups, used, terms).join(groups.select(F.col("group").alias("one"), "lang", "source"), "one")
    pairs = pairs.join(groups.select(F.col("group").alias("other"), F.col("source").alias("item")), "other")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    common = used.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(whole, "lang")
    common = common.select("ordinal", _share(F.col("n"), F.col("total"), F.col("terms")).alias("common"))
    by_value = Window.partitionBy("group").orderBy(F.desc("value"), "ordinal")
    marked = used.join(common, "ordinal").filter("share > common").select("group", "ordinal", _distance(F.col("share"), F.col("common")).alias("value"))
    marked = marked.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top)
    marked = marked.join(groups.select("group", "lang", "source"), "group").join(terms.select("ordinal", "term"), "ordinal")
    return pairs.union(marked.select("lang", "source", F.lit("term"), "term", "value", "rank"))
