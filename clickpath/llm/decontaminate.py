"""Benchmark passages in documents, by CGK embedding, bit sampling and exact edit distance.

A random walk reads a passage word by word: at each step it notes the word it stands on and
moves on or not, by a random bit of that word. Two passages a few edits apart soon stand on the
same words again, so a small edit distance becomes a small Hamming distance between their notes.
Comparing a few sampled notes then finds likely matches, and repeating with fresh bits finds
nearly all. The walks of different repeats are short and start at places spread over the whole item,
so that some of them miss the edits wherever these gather. Every place of a document takes part;
it leaves as soon as its notes fit no item. Candidates are confirmed by their exact edit distance in words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm import texts

EDIT_SHARE = 0.1  # words changed, added or left out, of an item's words
REPEATS = 16
SAMPLES = 4  # notes compared per repeat
STEPS = 12  # of a walk, which moves on every other step
NEIGHBOURS = 5  # words that a walk may start from
LEAST_WORDS = 8  # shorter items allow no edits; they are searched by the hash of all their words
_BLANKS = np.zeros(64, np.uint64)
PIECE_BYTES = 512 << 10  # of text searched at once, so that its hashes stay in the processor's cache
BLOCK_BYTES = 8 << 20  # of benchmark text searched for in one pass


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        starts, ends, first = texts.word_spans(data, offsets, texts.ALPHANUMERIC)
        return texts.word_hashes(data, starts, ends), first


def _plans(items: list[np.ndarray]) -> Iterator[tuple[int, list[int], dict[int, int]]]:
    """For each repeat: a seed, the sampled steps, and the word of each item that its walk starts from.

    That word is noted first. Of a few neighbours it is the one rarest in all items, as most places
    of a document then leave at once.
    """
    random = np.random.default_rng(7)
    long = {i: words for i, words in enumerate(items) if len(words) >= LEAST_WORDS}
    _, number, counts = np.unique(np.concatenate([*long.values(), _BLANKS]), return_inverse=True, return_counts=True)
    common = dict(zip(long, np.split(counts[number], np.cumsum([len(words) for words in long.values()])), strict=False))
    for repeat in range(REPEATS):
        starts = {}
        for i, words in long.items():
            room = len(words) - LEAST_WORDS  # the last start leaves room for the walk
            start = room * repeat // (REPEATS - 1)
            starts[i] = start + int(np.argmin(common[i][start : min(start + NEIGHBOURS, room + 1)]))
        later = random.choice(np.arange(2, STEPS), SAMPLES - 1, replace=False)
        yield int(random.integers(1, 1 << 62)) * 2 + 1, [0, *sorted(later.tolist())], starts


def _notes(words: np.ndarray, at: np.ndarray, seed: int, steps: list[int], known: list | None) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Walks over ``words`` from the places ``at``; those whose notes so far are not ``known`` stop.

    Returns the places left, the notes after each sampled step, and the last notes. The words end
    in as many blanks as a walk has steps.
    """
    bits = words * np.uint64(seed)
    now, note, every = at, np.zeros(1, np.uint64), []
    step = 0
    for k, sampled in enumerate(steps):
        while step < sampled:
            now = now + ((bits[now] >> np.uint64(63 - step)) & np.uint64(1)).view(np.int64)
            step += 1
        note = (note + words[now]) * np.uint64(0x9E3779B97F4A7C15)
        every.append(note)
        if known is not None:
            quick, exact = known[k]
            keep = np.flatnonzero(quick[(note >> np.uint64(48)).view(np.int64)])
            keep = keep[exact[np.minimum(np.searchsorted(exact, note[keep]), len(exact) - 1)] == note[keep]]
            at, now, note = at[keep], now[keep], note[keep]
    return at, every, note


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; the last places have none."""
    run = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        run = (run + words[k : k + len(run)]) * np.uint64(0x9E3779B97F4A7C15)
    return run


def _table(notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    quick = np.zeros(1 << 16, bool)
    quick[notes >> np.uint64(48)] = True
    return quick, np.unique(notes)


def edit_distance(item: list[int], window: list[int]) -> int:
    """Fewest word edits that turn the item into some stretch of the window, with one bit per item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for word in window:
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(level | up)) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(level | rise)) & full, rise & level
        best = min(best, distance)
    return best


class Index:
    """Benchmark items, hashed for each repeat."""

    def __init__(self, ids: list[int], passages: list[str]):
        hashes, first = _hashed(*texts.flat(pa.array(passages, pa.string())))
        self.ids, self.items = ids, [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        self.repeats = []
        self.short: dict[int, dict[int, list[int]]] = {}
        with np.errstate(over="ignore"):
            for i, words in enumerate(self.items):
                if 0 < len(words) < LEAST_WORDS:
                    self.short.setdefault(len(words), {}).setdefault(int(_runs(words, len(words))[0]), []).append(i)
            for seed, steps, starts in _plans(self.items):
                rows = []
                for i, start in starts.items():
                    rows.append(np.array(_notes(np.r_[self.items[i], _BLANKS], np.array([start]), seed, steps, None)[1])[:, 0])
                notes = np.array(rows, np.uint64).reshape(-1, SAMPLES)
                by_note: dict[int, list[tuple[int, int]]] = {}
                for (i, start), note in zip(starts.items(), notes[:, -1].tolist(), strict=True):
                    by_note.setdefault(note, []).append((i, start))
                if by_note:
                    self.repeats.append((seed, steps, [_table(notes[:, k]) for k in range(SAMPLES)], by_note))

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[dict[int, int]]:
        """For each text, the items it holds and their edit distances."""
        hashes, first = _hashed(data, offsets)
        found: list[dict[int, int]] = [{} for _ in range(len(offsets) - 1)]
        if not len(hashes):
            return found
        padded, places = np.r_[hashes, _BLANKS], np.arange(len(hashes))
        candidates = set()
        with np.errstate(over="ignore"):
            for length, by_run in self.short.items():
                runs = _runs(hashes, length)
                at = np.flatnonzero(np.isin(runs, np.array(list(by_run), np.uint64)))
                of = np.searchsorted(first, at, "right") - 1
                inside = at + length <= first[of + 1]
                for row, run in set(zip(of[inside].tolist(), runs[at[inside]].tolist(), strict=True)):
                    found[row].update(dict.fromkeys(by_run[run], 0))
            for seed, steps, known, by_note in self.repeats:
                at, _, notes = _notes(padded, places, seed, steps, known)
                of = np.searchsorted(first, at, "right") - 1
                for row, place, note in zip(of.tolist(), at.tolist(), notes.tolist(), strict=True):
                    candidates.update((row, place - start, i) for i, start in by_note.get(note, ()))
        for row, place, i in sorted(candidates):
            item, allowed = self.items[i], int(EDIT_SHARE * len(self.items[i]))
            if found[row].get(i, allowed + 1) == 0:
                continue
            window = hashes[max(first[row], place - allowed) : min(first[row + 1], place + len(item) + allowed)]
            distance = edit_distance(item.tolist(), window.tolist())
            if distance <= allowed:
                found[row][i] = min(distance, found[row].get(i, distance))
        return [{self.ids[i]: d for i, d in row.items()} for row in found]


def _blocks(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of at most ``BLOCK_BYTES`` of items each (or one longer item)."""
    ids: list[int] = []
    passages: list[str] = []
    size = 0
    for row in benchmark.select("item_id", "text").filter("item_id is not null and text is not null").toLocalIterator():
        if ids and size + len(row.text) > BLOCK_BYTES:
            yield Index(ids, passages)
            ids, passages, size = [], [], 0
        ids.append(row.item_id)
        passages.append(row.text)
        size += len(row.text)
    yield Index(ids, passages)


def with_leaks(documents: DataFrame, benchmark: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The documents with ``leaks``: the benchmark items they hold, each with its edit distance in words.

    Words are runs of letters and digits without regard to ASCII case. An item counts if its distance
    to a stretch of the text is at most a tenth of its words, so one of fewer than ten words must be
    there unchanged. Null and empty texts hold none, and items without words are in no text. The benchmark (item_id, text) is searched
    for in blocks of bounded size, each in one pass over the documents without a shuffle.
    """
    carry = [c for c in (documents.columns if carry is None else carry) if c != "leaks"]
    kind = "leaks array<struct<item_id:long,distance:int>>"
    out = documents.select(*dict.fromkeys([*carry, "text"])).withColumn("leaks so far", F.array().cast("array<struct<item_id:long,distance:int>>"))
    for index in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def work(rows: pa.Array, data: np.ndarray, offsets: np.ndarray, shared=shared) -> list[pa.Array]:
            found = [[{"item_id": i, "distance": d} for i, d in sorted(row.items())] for row in shared.value.search(data, offsets)]
            return [pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))]

        out = texts.append(out, kind, work, size=PIECE_BYTES).withColumn("leaks so far", F.concat("leaks so far", "leaks")).drop("leaks")
    return out.select(*carry, F.col("leaks so far").alias("leaks"))
