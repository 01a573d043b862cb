"""Byte-level BPE encoding and decoding in batches.

The symbols of all distinct words of a batch lie in one array. In each round every word merges
its pair of lowest rank; ranks are found by binary search over the sorted keys of all pairs. A
word without a pair to merge is finished and leaves, so later rounds are short.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickpath.llm import texts

PIECE_BYTES = 1 << 20

#: How this family of vocabularies splits text into words before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token bytes of a tokenizer file."""

    def __init__(self, content: str):
        file = json.loads(content)
        letters, ids = _byte_letters(), file["model"]["vocab"]
        as_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
        self.special = {token["content"]: token["id"] for token in file.get("added_tokens", [])}
        as_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.base = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.base[byte] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        tokens = [as_bytes.get(i, b"") for i in range(max(as_bytes) + 1)]
        self.token_ends = np.cumsum([0, *map(len, tokens)])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def words(self, text: str) -> list[str]:
        """The text in words; special tokens stand alone."""
        if self.split is None or not any(token in text for token in self.special):
            return _WORDS.findall(text)
        return [w for part in self.split.split(text) for w in ([part] if part in self.special else _WORDS.findall(part))]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's begin."""
        encoded = [w.encode() for w in words]
        symbols = self.base[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in encoded])
        done_symbols, done_owner = [symbols[:0]], [owner[:0]]
        none = len(self.ranks)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank = np.full(len(symbols), none)
            rank[:-1] = np.where((self.keys[place] == key) & (owner[:-1] == owner[1:]), self.ranks[place], none)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            finished = lowest == none
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])
            hit = np.flatnonzero((rank == lowest) & ~finished)
            # In a run such as aaaa, each pair overlaps the next: the first, third ... merge.
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1]) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = ~finished
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.searchsorted(owner[order], np.arange(len(words) + 1))

    def encode(self, rows: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        number: dict[str, int] = {}
        split = [[number.setdefault(w, len(number)) for w in self.words(text)] for text in rows]
        ids, begins = self.merge(["" if w in self.special else w for w in number])
        sizes = np.diff(begins)
        special = [(n, self.special[w]) for w, n in number.items() if w in self.special]
        if special:
            ids = np.r_[ids, [i for _, i in special]]
            begins, sizes = begins.copy(), sizes.copy()
            for k, (n, _) in enumerate(special):
                begins[n], sizes[n] = len(ids) - len(special) + k, 1
        flat = np.array([n for row in split for n in row], np.int64)
        out_ends = np.r_[0, np.cumsum(sizes[flat])]
        source = np.arange(out_ends[-1]) + np.repeat(begins[flat] - out_ends[:-1], sizes[flat])
        return ids[source], out_ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; ids outside the vocabulary stand for nothing, broken characters for U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self.token_ends) - 1), ids, -1)
        sizes = np.where(ids >= 0, self.token_ends[ids + 1] - self.token_ends[ids], 0)
        ends = np.r_[0, np.cumsum(sizes)]
        source = np.arange(ends[-1]) + np.repeat(self.token_ends[ids] - ends[:-1], sizes)
        data, cuts = self.token_bytes[source].tobytes(), ends[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary in a tokenizer file of the program's own machine; by default byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode(documents: DataFrame, vocabulary: Vocabulary, carry: list[str] | None = None) -> DataFrame:
    """The documents with their whole texts as token ``ids``; a null or empty text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def work(rows: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        ids, begins = shared.value.encode([t or "" for t in rows.to_pylist()])
        return [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))]

    return texts.append(documents, "ids array<int>", work, carry, size=PIECE_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows with the ``decoded`` text of their ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    source = encoded.drop("decoded")
    place = source.columns.index("ids")

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = part.column(place).fill_null([]) if part.column(place).null_count else part.column(place)
                offsets = rows.offsets.to_numpy().astype(np.int64)
                ids = rows.values.fill_null(-1).to_numpy()[offsets[0] : offsets[-1]].astype(np.int64)
                decoded = shared.value.decode(ids, offsets - offsets[0])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.string())], names=[*part.schema.names, "decoded"])

    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField("decoded", T.StringType())]))
