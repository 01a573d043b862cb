"""Document quality by an interpolated modified Kneser-Ney model of trusted text.

The model is one of word n-grams. They are counted over all trusted documents, and their number
grows with the text. So the n-grams of trusted texts and of all documents are dealt by their middle
word, where all that a probability needs is at hand, and summed up per text. They are several times
as large as the texts, so they are dealt in turns: each reads all texts again, but keeps only its
share of the n-grams, and its shuffle files go before the next. Words that the model doesn't know
are spelt: a second model, of byte classes, gives their bytes' probabilities. Its alphabet bounds
its table, which is broadcast.

A text that the model has read would look far better than others. So trusted texts are counted in
two halves, copies in the same half, and every text is measured by the half that it isn't part of.
Neither model minds a text that repeats common words, so repetition is measured by itself. A document
is rejected if any measure lies outside the quantiles that trusted documents of its language keep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm import texts
from clickpath.llm.membership import within
from clickpath.session import fresh_folder, shuffles_removed

ORDER = 4
ALPHABET = 48
TAIL = 0.001  # share of trusted documents of a language beyond either bound
SLACK = 1.1  # factor by which a measure must pass the bound
MEASURES = ["perplexity", "spelling", "repetition"]
BUCKET_BYTES = 3 << 20  # text whose n-grams make up a bucket
BLOCK_BYTES = 4 << 20  # text whose n-grams a task deals at once
TURNS = 8  # shares of the buckets that are dealt one after the other


START, END = np.uint64(0x5851F42D4C957F2C), np.uint64(0x14057B7EF767814E)  # stand for words before and after a text


def _byte_classes() -> np.ndarray:
    """a-z one each; capitals, digits, white space, stop, comma and other signs; bytes of other letters by their low bits."""
    classes = np.full(256, 32, np.int32)
    classes[97:123] = np.arange(26)
    classes[65:91], classes[48:58] = 26, 27
    classes[[32, 9, 10, 13]] = [28, 29, 29, 29]
    classes[ord(".")], classes[ord(",")] = 30, 31
    classes[128:192] = 33 + np.arange(64) % 14
    classes[192:] = 47
    return classes


CLASSES = _byte_classes()
_BLANK = 29


def _codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each position's n-gram of ``ORDER`` classes as one number."""
    symbols = CLASSES[data]
    return texts.histories(symbols, offsets, ORDER - 1, ALPHABET, _BLANK) * ALPHABET + symbols


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET**ORDER, np.int64)
    for _, data, offsets in texts.pieces(batches, 0):
        counts += np.bincount(_codes(data, offsets), minlength=len(counts))
    seen = np.flatnonzero(counts)
    for first in range(0, len(seen), 100_000):
        part = seen[first : first + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(counts[part])], names=["gram", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """The three modified Kneser-Ney discounts, for n-grams seen once, twice and more often."""
    return _estimated(*counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4))).first())


def _estimated(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """The discounts by how many n-grams are seen once, twice, three and four times."""
    if not (n1 and n2 and n3):
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def train(trusted: DataFrame) -> np.ndarray:
    """log2 probability of each class after each history of ``ORDER`` - 1 classes, learnt from all texts of ``trusted``."""
    folder = fresh_folder(trusted.sparkSession, "quality")
    trusted.select(F.col("text").cast("string")).mapInArrow(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/grams")
    grams = trusted.sparkSession.read.schema("gram long, n long").parquet(f"{folder}/grams")
    orders = [grams]
    for order in range(ORDER - 1, 0, -1):  # how many different classes precede the shorter n-gram
        orders.append(orders[-1].groupBy((F.col("gram") % ALPHABET**order).alias("gram")).agg(F.count("*").alias("n")))
    table = np.full(ALPHABET, 1 / ALPHABET)
    for order, counts in enumerate(reversed(orders), 1):
        once, twice, more = _discounts(counts)
        history = F.floor(F.col("gram") / ALPHABET)
        off = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        contexts = counts.groupBy(history.alias("history")).agg(F.sum("n").alias("total"), F.sum(off).alias("off"))
        shares = counts.join(contexts, history == F.col("history")).select("gram", ((F.col("n") - off) / F.col("total")).alias("share"))
        # At most one row per possible n-gram or history: the alphabet bounds both.
        shares, contexts = shares.toArrow(), contexts.select("history", (F.col("off") / F.col("total")).alias("rest")).toArrow()
        rest = np.ones(ALPHABET ** (order - 1))
        rest[contexts["history"].to_numpy()] = contexts["rest"].to_numpy()
        lower = table.reshape(-1, ALPHABET) if order > 1 else table[None]
        table = (rest.reshape(-1, len(lower))[:, :, None] * lower[None]).reshape(-1)
        table[shares["gram"].to_numpy()] += shares["share"].to_numpy()
    return np.log2(table).astype(np.float32)


def _words(data: np.ndarray, offsets: np.ndarray, other: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words between two ``START`` and one ``END`` a text, with each one's text and place in it.

    The lowest bit of a hash is the half that its text belongs to, or the ``other`` half. The text's
    smallest word hash decides, which copies and most near copies share. Also returned are each
    word's first byte, and the byte after the white space character that follows it.
    """
    starts, ends, first = texts.word_spans(data, offsets, texts.NOT_SPACE)
    hashes, counts = texts.word_hashes(data, starts, ends), np.diff(first)
    half, filled = np.zeros(len(counts), np.uint64), np.flatnonzero(counts)
    if len(filled):
        half[filled] = np.minimum.reduceat(hashes, first[filled]) >> np.uint64(3) & np.uint64(1)
    rows = np.repeat(np.arange(len(counts)), counts + 3)
    places = np.arange(len(rows)) - np.repeat(first[:-1] + 3 * np.arange(len(counts)), counts + 3)
    words = np.where(places < 2, START, END)
    words[(places >= 2) & (places < counts[rows] + 2)] = hashes
    words = words & ~np.uint64(1) | half[rows] ^ np.uint64(other)
    return words, rows, places, starts, np.minimum(ends + 1, np.repeat(offsets[1:], counts))


def _turned(word: np.ndarray, bits: int) -> np.ndarray:
    return word << np.uint64(bits) | word >> np.uint64(64 - bits)


def _triples(words: np.ndarray, last: np.ndarray) -> np.ndarray:
    return _turned(words[last - 2], 34) ^ _turned(words[last - 1], 17) ^ words[last]


def _runs(of: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings each text's equal n-grams together, and the text, n-gram and first place of each run."""
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    first = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])][: len(grams)])
    return order, of[first], grams[first], first


class Deal(NamedTuple):
    """How n-grams are dealt into buckets by one of their words. Those of ``frequent`` words (sorted) are split into ``parts`` by a second word."""

    buckets: int
    frequent: np.ndarray
    parts: np.ndarray

    @property
    def turns(self) -> int:
        return min(TURNS, self.buckets)

    def parts_of(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.parts[at], np.uint64(1))

    def bucket(self, words: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Upper halves of hashes choose the bucket, and lower halves tell words apart in it."""
        return ((words >> np.uint64(32)) + part) % np.uint64(self.buckets)

    def split(self, words: np.ndarray, by: np.ndarray) -> np.ndarray:
        return self.bucket(words, (by >> np.uint64(32)) % self.parts_of(words))

    def everywhere(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of ``words``, once for each bucket that has a part of their n-grams, and these buckets."""
        parts = self.parts_of(words).astype(np.int64)
        places = np.repeat(np.arange(len(words)), parts)
        part = np.arange(len(places)) - np.repeat(np.cumsum(parts) - parts, parts)
        return places, self.bucket(words[places], part.astype(np.uint64))


def _plan(documents: DataFrame) -> Deal:
    """Buckets of about ``BUCKET_BYTES`` of text, and the words that would take up a large part of one."""
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets, most = -(-size // BUCKET_BYTES) or 1, BUCKET_BYTES // 4
    found = {int(END & ~np.uint64(1) | np.uint64(half)): 1 for half in (0, 1)}

    def often(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in texts.pieces(batches, 0, BLOCK_BYTES):
            words, n = np.unique(_words(data, offsets, other=False)[0], return_counts=True)
            taken = n * (len(data) / max(n.sum(), 1))
            often = taken * size > len(data) * most / 2
            yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(taken[often])], names=["word", "taken"])

    if buckets > 1:
        counts = documents.select(F.col("text").cast("string")).mapInArrow(often, "word long, taken double").groupBy("word").agg(F.sum("taken").alias("taken"))
        for word, taken in counts.filter(F.col("taken") > most).collect():
            # A trusted text's words are looked up in the other half, so both halves of a word are split alike.
            for half in (0, 1):
                key = word & ~1 & (1 << 64) - 1 | half
                found[key] = max(found.get(key, 1), min(buckets, int(-(-taken // most))))
    frequent = np.array(sorted(found), np.uint64)
    return Deal(buckets, frequent, np.array([found[int(word)] for word in frequent], np.uint64))


_BLOCKS = "bucket int, kind int, a binary, b binary, c binary, d binary, e binary, f binary"


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``; ``first`` has their first places and the end."""
    ends = (first * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _blocks(deal: Deal, turn: int, kind: int, buckets: np.ndarray, columns: list[np.ndarray], texts_of: tuple[np.ndarray, np.ndarray] | None = None) -> pa.RecordBatch:
    """One row for each of this turn's buckets, with the values dealt to it; ``texts_of`` has each value's text and the texts' keys."""
    own = np.flatnonzero(buckets % np.uint64(deal.turns) == turn)
    number = (buckets[own] // np.uint64(deal.turns)).astype(np.min_scalar_type(deal.buckets))
    order = np.argsort(number, kind="stable")
    number, own = number[order], own[order]
    first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]][: len(number)])
    bounds = np.r_[first, len(number)]
    arrays = [_binary(column[own], bounds) for column in columns]
    if texts_of:
        of, keys = texts_of[0][own], texts_of[1]
        runs = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (number[1:] != number[:-1])][: len(of)])
        starts = np.searchsorted(runs, bounds)
        arrays += [_binary(keys[of[runs]], starts), _binary(np.diff(np.r_[runs, len(of)]).astype(np.int32), starts)]
    arrays += [pa.nulls(len(first), pa.binary())] * (6 - len(arrays))
    return pa.RecordBatch.from_arrays([pa.array(number[first].astype(np.int32)), pa.array(np.full(len(first), kind, np.int32)), *arrays], names=list("abcdefgh"))


def _dealt(deal: Deal, blocks: DataFrame) -> DataFrame:
    """Each bucket's blocks in one task, by kind."""
    return blocks.repartitionById(-(-deal.buckets // deal.turns), F.col("bucket")).sortWithinPartitions("bucket", "kind")


def _received(batches: Iterable[pa.RecordBatch], types: list[list[type]], most: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Bucket, kind and columns of the blocks; those of the last kind come in portions of about ``most`` values."""
    held, key, size = [], None, 0

    def joined() -> tuple[int, int, list[np.ndarray]]:
        return *key, [np.concatenate([np.frombuffer(row[i], dtype) for row in held]) for i, dtype in enumerate(types[key[1]])]

    for batch in batches:
        columns = [batch.column(i) for i in range(2, 8)]
        for row, now in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            if held and (now != key or now[1] == len(types) - 1 and size >= most):
                yield joined()
                held, size = [], 0
            key = now
            held.append([columns[i][row].as_buffer() for i in range(len(types[now[1]]))])
            size += held[-1][0].size // np.dtype(types[now[1]][0]).itemsize
    if held:
        yield joined()


def _starts(*keys: np.ndarray) -> np.ndarray:
    """The first places of runs of equal values in all of the sorted ``keys``."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _sizes(starts: np.ndarray, end: int) -> np.ndarray:
    return np.diff(np.r_[starts, end])


class WordModel(NamedTuple):
    """Counts of word n-grams: ``pairs`` has blocks of them, the texts give the longer ones.

    ``discounts`` are those of one, two and three words. ``totals`` has for each half how many
    different pairs there are, ``frequent`` the words whose counts lie in several blocks, with their ``counts``.
    """

    trusted: DataFrame
    pairs: DataFrame
    discounts: np.ndarray
    totals: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray

    def off(self, n: np.ndarray, order: int) -> np.ndarray:
        return self.discounts[order - 1][np.minimum(n, 3) - 1]

    def chance(self, words: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The probability of single words that follow ``n`` different ones."""
        return (n - self.off(n, 1)) / self.totals[(words & 1).astype(np.int64)]

    def end(self, unknown: list[float]) -> np.ndarray:
        """What the end of a text has above an unknown word, for each half."""
        values = np.zeros(2)
        for half in np.flatnonzero(self.totals):
            word = END & ~np.uint64(1) | np.uint64(half)
            n = self.counts[self.frequent == word]
            values[half] = np.log2(self.chance(np.array([word]), n)[0]) - unknown[half]
        return values


def _count_pairs(deal: Deal) -> Callable:
    """Counts the pairs of each bucket, dealt by their last word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, (u, v, w) in _received(batches, [[np.uint32, np.uint64, np.uint64], []], 0):
            order = np.lexsort((u, v, w))
            u, v, w = u[order], v[order], w[order]
            triples = _starts(u, v, w)
            threes, v, w = _sizes(triples, len(u)), v[triples], w[triples]
            pairs = _starts(v, w)
            twos, v, w = _sizes(pairs, len(v)), v[pairs], w[pairs]
            words = _starts(w)
            ones = _sizes(words, len(w))
            frequent = np.isin(w[words], deal.frequent)
            stats = [np.bincount(np.minimum(n, 5), minlength=6)[1:5] for n in (threes, twos)]
            for half in (0, 1):
                n = ones[~frequent & (w[words] & np.uint64(1) == half)]
                stats += [np.bincount(np.minimum(n, 5), minlength=6)[1:6], [n.sum()]]
            whole = lambda values: pa.array([values.tobytes()], pa.binary())
            split = pa.array([[{"word": int(x), "n": int(n)} for x, n in zip(w[words][frequent].view(np.int64), ones[frequent], strict=True)]], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [whole(v), whole(w), whole(twos.astype(np.int32)), whole(np.repeat(ones, ones).astype(np.int32)), pa.array([np.concatenate(stats).astype(np.int64)]), split], names=["v", "w", "n", "ones", "stats", "split"]
            )

    return run


def count_words(trusted: DataFrame) -> tuple[WordModel, list[float]]:
    """The word model of all texts of ``trusted``, and for each half the log2 probability of a word it doesn't know."""
    spark, folder = trusted.sparkSession, fresh_folder(trusted.sparkSession, "quality")
    trusted = trusted.select(F.col("text").cast("string"))
    deal = _plan(trusted)

    def triples(turn: int) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, data, offsets in texts.pieces(batches, 0, BLOCK_BYTES):
                words, _, places, *_ = _words(data, offsets, other=False)
                last = np.flatnonzero(places >= 2)
                v, w = words[last - 1], words[last]
                yield _blocks(deal, turn, 0, deal.split(w, v), [words[last - 2].astype(np.uint32), v, w])

        return run

    schema = "v binary, w binary, n binary, ones binary, stats array<long>, split array<struct<word: long, n: long>>"
    with shuffles_removed(spark):
        for turn in range(deal.turns):
            _dealt(deal, trusted.mapInArrow(triples(turn), _BLOCKS)).mapInArrow(_count_pairs(deal), schema).write.mode("append").parquet(folder)
    pairs = spark.read.schema(schema).parquet(folder)
    stats = np.zeros(20, np.int64)
    for at, n in pairs.select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect():
        stats[at] = n
    # At most a few words for each bucket.
    split = {row.word & (1 << 64) - 1: row.n for row in pairs.select(F.inline("split")).groupBy("word").agg(F.sum("n").alias("n")).collect()}
    ones = stats[8:].reshape(2, 6)
    for word, n in split.items():
        ones[word & 1] += np.r_[np.arange(1, 6) == min(n, 5), n]
    discounts = np.array([_estimated(*map(int, counts)) for counts in (ones.sum(axis=0)[:4], stats[4:8], stats[:4])])
    totals = ones[:, 5]
    off = np.c_[ones[:, :2], ones[:, 2:5].sum(axis=1)] @ discounts[0]
    unknown = [float(np.log2(off[half] / totals[half])) if totals[half] else 0.0 for half in (0, 1)]
    frequent = np.array(sorted(split), np.uint64)
    return WordModel(trusted, pairs.select("v", "w", "n", "ones"), discounts, totals, frequent, np.array([split[int(word)] for word in frequent], np.int64)), unknown


def _joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``wanted`` values that are in the sorted ``keys``, and their places there."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hits = np.flatnonzero(keys[at] == wanted)
    return hits, at[hits]


class _Bucket:
    """The model's part for the n-grams of a bucket, which are dealt by their middle word.

    A text's log2 probability is a sum of values: what an n-gram adds to the probability by its
    shorter form, and what it costs as a context to fall back on shorter ones. Values of known words
    are relative to unknown ones.
    """

    def __init__(self, model: WordModel, unknown: list[float], words: list, pairs: list, triples: list):
        self.words, first = np.unique(words[0], return_index=True)
        self.word_values = np.log2(model.chance(self.words, words[1][first])) - np.array(unknown)[(self.words & 1).astype(np.int64)]
        v, w, n, ones = pairs
        keys = _joined(v, w)
        order = np.argsort(keys)
        self.pairs, v, w, n, ones = keys[order], v[order], w[order], n[order], ones[order]
        self.after_one, total, off, shares, of = self._contexts(v, n, model.off(n, 2))
        chance = model.chance(w, ones)
        self.pair_values, self.rest_of_one = np.log2(1 + shares / off[of] / chance), np.log2(off / total)
        chance = (shares + off[of] * chance) / total[of]
        u, v, w = triples
        contexts = _joined(v, u)
        order = np.lexsort((w, contexts))
        contexts, v, w = contexts[order], v[order], w[order]
        first = _starts(contexts, w)
        n, v, w = _sizes(first, len(w)), v[first], w[first]
        self.after_two, total, off, shares, of = self._contexts(contexts[first], n, model.off(n, 3))
        self.triples, self.rest_of_two = _joined(of, w), np.log2(off / total)
        self.triple_values = np.log2(1 + shares / off[of] / chance[np.searchsorted(self.pairs, _joined(v, w))])

    @staticmethod
    def _contexts(contexts: np.ndarray, n: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, ...]:
        """Different contexts, their sums of counts and discounts, and each n-gram's discounted count and the place of its context."""
        first = _starts(contexts)
        sums = [np.add.reduceat(values, first) if len(first) else np.zeros(0) for values in (n, off)]
        return contexts[first], *sums, n - off, np.repeat(np.arange(len(first)), _sizes(first, len(contexts)))

    def values(self, u: np.ndarray, v: np.ndarray, w: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """What the model knows of each middle word and of the word after it."""
        out = np.zeros(len(v))
        hits, at = _found(self.words, v)
        out[hits] += self.word_values[at] + spelt[hits]
        hits, at = _found(self.after_one, v)
        out[hits] += self.rest_of_one[at]
        hits, at = _found(self.pairs, _joined(v, w))
        out[hits] += self.pair_values[at]
        seen, context = _found(self.after_two, _joined(v, u))
        out[seen] += self.rest_of_two[context]
        hits, at = _found(self.triples, _joined(context, w[seen]))
        out[seen[hits]] += self.triple_values[at]
        return out


def _known(documents: DataFrame, measured: Callable, model: WordModel, unknown: list[float]) -> DataFrame:
    """``same`` and ``known``: what the model knows of the texts with a key. One share of the buckets is dealt at a time."""
    spark, folder = documents.sparkSession, fresh_folder(documents.sparkSession, "quality")
    deal, stored, trusted = _plan(documents), model.pairs, model.trusted
    model = model._replace(pairs=None, trusted=None)  # what tasks need of it

    def pairs(turn: int) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    v, w, n, ones = (np.frombuffer(batch.column(i)[row].as_buffer(), dtype) for i, dtype in enumerate((np.uint64, np.uint64, np.int32, np.int32)))
                    hits, at = _found(model.frequent, w)
                    ones = ones.copy()
                    ones[hits] = model.counts[at]
                    words = _starts(w)
                    places, buckets = deal.everywhere(w[words])
                    yield _blocks(deal, turn, 0, buckets, [w[words][places].astype(np.uint32), ones[words][places]])
                    places, buckets = deal.everywhere(v)
                    yield _blocks(deal, turn, 1, buckets, [v[places].astype(np.uint32), w[places].astype(np.uint32), n[places], ones[places]])

        return run

    def triples(turn: int, trusted: bool) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in texts.pieces(batches, 0, BLOCK_BYTES):
                words, of, places, *spelt = _words(data, offsets, other=False)[:3] if trusted else measured(data, offsets)[:4]
                last = np.flatnonzero(places >= 2)
                columns = [words[last - back].astype(np.uint32) for back in (2, 1, 0)]
                buckets = deal.split(words[last - 1], words[last - 2])
                if trusted:
                    yield _blocks(deal, turn, 2, buckets, columns)
                else:
                    yield _blocks(deal, turn, 3, buckets, [*columns, spelt[0][last - 1].astype(np.float32)], (of[last], rows.column(1).to_numpy()))

        return run

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, count = np.uint32, np.int32
        types = [[word, count], [word, word, count, count], [word, word, word], [word, word, word, np.float32, np.int64, count]]
        bucket, part, now = None, {}, None
        for number, kind, columns in _received(batches, types, BUCKET_BYTES // 8):
            if number != now:
                now, bucket, part = number, None, {i: [np.zeros(0, dtype) for dtype in types[i]] for i in range(3)}
            if kind < 3:
                part[kind] = columns
                continue
            bucket = bucket or _Bucket(model, unknown, *part.values())
            values = bucket.values(*columns[:4])
            sums = np.add.reduceat(values, np.r_[0, np.cumsum(columns[5])[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array(columns[4]), pa.array(sums)], names=["same", "known"])

    with shuffles_removed(spark):
        for turn in range(deal.turns):
            blocks = stored.mapInArrow(pairs(turn), _BLOCKS).union(trusted.mapInArrow(triples(turn, True), _BLOCKS)).union(documents.mapInArrow(triples(turn, False), _BLOCKS))
            _dealt(deal, blocks).mapInArrow(summed, "same long, known double").groupBy("same").agg(F.sum("known").alias("known")).write.mode("append").parquet(folder)
    return spark.read.schema("same long, known double").parquet(folder).groupBy("same").agg(F.sum("known").alias("known"))


def perplexity(documents: DataFrame, spelling: np.ndarray, model: WordModel, unknown: list[float], carry: list[str] | None = None) -> DataFrame:
    """The documents with the ``MEASURES`` of their whole texts; null for a null or empty text.

    They are the perplexity per byte, the same if all words are spelt, and how often the text's
    three-word sequences occur in it on average.
    """
    carry = documents.columns if carry is None else carry
    shared = documents.sparkSession.sparkContext.broadcast(spelling)
    base, end = np.array(unknown), model.end(unknown)

    def measured(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """The words as of ``_words``, the bits to spell each, and each text's bits if no word were known."""
        words, rows, places, starts, ends = _words(data, offsets, other=True)
        bits = -shared.value[_codes(data, offsets)]
        sums = np.zeros(len(bits) + 1)
        np.cumsum(bits, dtype=np.float64, out=sums[1:])
        spelt, counts = np.zeros(len(words)), np.bincount(rows, minlength=len(offsets) - 1) - 3
        spelt[(places >= 2) & (places < counts[rows] + 2)] = sums[ends] - sums[starts]
        half = (words[np.cumsum(counts + 3) - 1] & np.uint64(1)).astype(np.int64)
        sizes, whole = np.diff(offsets), sums[offsets[1:]] - sums[offsets[:-1]]
        return words, rows, places, spelt, whole - (counts + 1) * base[half] - end[half], np.exp2(whole / np.maximum(sizes, 1)), sizes

    def whole(_: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        words, rows, places, _, bits, spelling, sizes = measured(data, offsets)
        triple = np.flatnonzero(places >= 2)
        different = np.bincount(_runs(rows[triple], _triples(words, triple))[1], minlength=len(sizes))
        repetition = np.bincount(rows[triple], minlength=len(sizes)) / different
        return [pa.array(bits), pa.array(sizes), pa.array(spelling, mask=sizes == 0), pa.array(repetition, mask=sizes == 0)]

    # Equal texts have equal sums, so a text's hash is its key, and the sum over all copies is shared out.
    same = F.xxhash64(F.col("text").cast("string")).alias("same")
    keyed = documents.filter("text <> ''").select(F.col("text").cast("string"), same)
    known = _known(keyed, measured, model, unknown).join(keyed.groupBy("same").agg(F.count("*").alias("copies")), "same")
    out = texts.append(documents.withColumn("same", same), "spelt double, size long, spelling double, repetition double", whole, [*carry, "same"])
    bits = F.col("spelt") - F.coalesce(F.col("known") / F.col("copies"), F.lit(0.0))
    return out.join(known, "same", "left").select(*carry, F.when(F.col("size") > 0, F.pow(F.lit(2.0), bits / F.col("size"))).alias("perplexity"), "spelling", "repetition")


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``lang``, the ``MEASURES``, the bounds ``lowest`` and ``highest`` of the perplexity, and ``kept``.

    Trusted are the documents that ``labels`` (doc_id, quality) gives quality 1. Each language has
    its own bounds, taken over all its trusted documents; a null language is one of its own. A
    document is kept if all measures lie within them, if it has no text to judge, or if no trusted document has its language.
    """
    documents = documents.select("doc_id", "lang", "text")
    good = labels.filter("quality = 1").select("doc_id").distinct()
    folder = fresh_folder(documents.sparkSession, "quality")
    within(documents, good).select(F.col("text").cast("string")).write.option("compression", "zstd").parquet(f"{folder}/trusted")
    trusted = documents.sparkSession.read.schema("text string").parquet(f"{folder}/trusted")
    spelling, (model, unknown) = train(trusted), count_words(trusted)
    scored = perplexity(documents, spelling, model, unknown, ["doc_id", "lang"])
    scored.write.parquet(f"{folder}/scored")
    scored = documents.sparkSession.read.schema(scored.schema).parquet(f"{folder}/scored")
    quantiles = [F.percentile_approx(measure, [TAIL, 1 - TAIL], 10_000).alias(f"{measure} bounds") for measure in MEASURES]
    bounds = scored.join(good, "doc_id", "left_semi").groupBy(F.col("lang").alias("of")).agg(*quantiles)
    lowest, highest = ({measure: op(F.col(f"{measure} bounds")[i]) for measure in MEASURES} for i, op in enumerate((lambda x: x / SLACK, lambda x: x * SLACK)))
    kept = F.lit(True)
    for measure in MEASURES:
        kept &= F.coalesce(F.col(measure).between(lowest[measure], highest[measure]), F.lit(True))
    judged = scored.join(bounds, scored["lang"].eqNullSafe(bounds["of"]), "left")
    return judged.select("doc_id", "lang", *MEASURES, lowest["perplexity"].alias("lowest"), highest["perplexity"].alias("highest"), kept.alias("kept"))
