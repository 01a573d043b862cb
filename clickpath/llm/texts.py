"""Flat numpy views of Arrow text columns, shared by the operators of this package.

A batch's texts lie in one byte array with one offset per row, so words can be found
and hashed for thousands of rows in a few vector operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once inside a task; a longer single text is handled alone.
PIECE_BYTES = 1 << 20

#: Bytes whose words are hashed at once.
HASH_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that only ASCII white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 9, 10, 11, 12, 13]] = False

#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (with a last entry for the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str | int = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in runs of about ``size`` bytes of text, each with its flat bytes and offsets."""
    for batch in batches:
        data, offsets = flat(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last
    # The worker process stays for other tasks; it gives back what this one no longer needs.
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the first word of each text."""
    inside = letters[data]
    edges = np.unique(offsets)[:-1] if len(data) else np.zeros(0, np.int64)
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[edges] = False
        after[edges - 1] = False  # for the first edge that is the last byte of all
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes, from running sums over blocks of whole words.

    The sums take some fifty times the memory of their bytes, so a very long text is hashed block by block.
    """
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_BYTES, "right")))
        begin, end = starts[first], ends[last - 1]
        up, down = _power_table(end - begin + 1)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum((LOWER[data[begin:end]].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        here, there = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = mix((sums[there] - sums[here]) * down[here])
        first = last
    return hashes


def append(frame: DataFrame, columns: str, work: Callable[[list, np.ndarray, np.ndarray], list[pa.Array]], carry: list[str] | None = None, column: str = "text", size: int = PIECE_BYTES) -> DataFrame:
    """The frame's ``carry`` columns (all by default) and new ``columns`` that ``work`` computes from the text.

    ``work(texts, data, offsets)`` gets some rows' texts as an Arrow array and as flat bytes, and
    returns one array per new column. A column of the frame with a new column's name is replaced.
    """
    added = T._parse_datatype_string(columns)
    carry = [name for name in (frame.columns if carry is None else carry) if name not in added.names]
    source = frame.select(*(frame[name] for name in carry), frame[column].cast("string").alias("text to read"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, len(carry), size):
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *work(rows.column(len(carry)), data, offsets)], names=schema.names)

    return source.mapInArrow(run, schema)


def histories(symbols: np.ndarray, offsets: np.ndarray, order: int, alphabet: int, blank: int) -> np.ndarray:
    """For each position, the ``order`` symbols before it in its text as one number; ``blank`` stands before a text."""
    code = np.zeros(len(symbols), np.int32)
    starts, ends = offsets[:-1], offsets[1:]
    for back in range(order, 0, -1):
        before = np.full(len(symbols), blank, np.int32)
        before[back:] = symbols[:-back]
        for place in range(back):
            early = starts + place
            before[early[early < ends]] = blank
        code = code * alphabet + before
    return code


def text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums over each text's positions; an empty text has 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
    return sums
