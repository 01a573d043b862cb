"""Chat conversations as training text, with turns that conversations share written once.

Conversations are sorted by their formatted text, so those that begin alike are neighbours. Runs
of neighbours are merged into packs: a pack's text is a prefix tree read depth first, one segment
per turn. A segment knows the position of its first character within its conversation and the
stretches of the pack that it may attend to, which are its ancestors; so each conversation can be
read back from the pack as if it stood alone.

A pack has a bounded size. Where a tree is larger, the next pack repeats the turns that are still open.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

PACK_CHARS = 200_000  # a pack ends with the conversation that reaches this
TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that chat templates treat as control tokens, after their first character; backslashes before the rest make them plain text.
_REST = r"(?=/?s>|/?INST\]|/?SYS>>|\|\w+\|>)"
_CONTROL = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SEGMENT = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("attends", pa.list_(_SPAN)), ("loss", _SPAN)])
_PACK = pa.schema([("text", pa.string()), ("segments", pa.list_(_SEGMENT)), ("conversations", pa.list_(pa.struct([("key", pa.string()), ("segment", pa.int64())])))])


def escape(text: str) -> str:
    """The text with one more backslash in each control string, escaped ones included, so that it can be undone."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str | None, text: str | None) -> str:
    return f"{TURN}{escape(role or '')}{TEXT}{escape(text or '')}{END}"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = (turn.split(TEXT, 1) for turn in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN))
    return [(unescape(role), unescape(text)) for role, text in turns] if formatted else []


def _formatted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [[format_turn(t["role"], t["text"]) for t in turns] for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(map("".join, rows), pa.string())], names=["conv_id", "formatted"])


class _Pack:
    def __init__(self) -> None:
        self.text: list[str] = []
        self.size = 0
        self.segments: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[str, int]] = []

    def add(self, key: str, turns: list[str]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and turns[shared] == self.path[shared][0]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            parent = self.segments[self.path[-1][1]] if self.path else None
            attends = [dict(x) for x in parent["attends"]] if parent else []
            if parent and attends and attends[-1]["end"] == parent["start"]:
                attends[-1]["end"] = parent["end"]
            elif parent:
                attends.append({"start": parent["start"], "end": parent["end"]})
            begin = self.size + turn.index(TEXT) + len(TEXT)
            learnt = turn.startswith(f"{TURN}assistant{TEXT}")
            self.segments.append({
                "start": self.size, "end": self.size + len(turn), "position": parent["position"] + parent["end"] - parent["start"] if parent else 0,
                "attends": attends, "loss": {"start": begin, "end": self.size + len(turn) - len(END)} if learnt else None,
            })
            self.path.append((turn, len(self.segments) - 1))
            self.text.append(turn)
            self.size += len(turn)
        self.leaves.append({"key": key, "segment": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        row = {"text": "".join(self.text), "segments": self.segments, "conversations": self.leaves}
        return pa.RecordBatch.from_pylist([row], schema=_PACK)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = _Pack()
    for batch in batches:
        for key, formatted in zip(batch.column("key").to_pylist(), batch.column("formatted").to_pylist(), strict=True):
            pack.add(key, [turn + END for turn in formatted.split(END)[:-1]])
            if pack.size >= PACK_CHARS:
                yield pack.batch()
                pack = _Pack()
    if pack.leaves:
        yield pack.batch()


def format_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Packs of formatted conversations, and the ``key`` of each ``conv_id`` in them.

    ``conversations`` has a row per turn: conv_id, turn, role, text. Turns are put in order of turn, then
    role and text, null first; a null role or text is empty, and repeated rows are turns of their own.
    Turns without conv_id form one conversation. Only texts of the role assistant are under the loss mask.
    Equal conversations share one place in the packs, however many they are.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    schema = T.StructType([turns.schema["conv_id"], T.StructField("formatted", T.StringType())])
    formatted = turns.mapInArrow(_formatted, schema).withColumn("key", F.sha2("formatted", 256))
    ordered = formatted.groupBy("key").agg(F.first("formatted").alias("formatted")).repartitionByRange("formatted").sortWithinPartitions("formatted")
    return ordered.mapInArrow(_packed, from_arrow_schema(_PACK)), formatted.select("conv_id", "key")


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "formatted", "turns", "loss"]
    kinds = [pa.string(), pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string()]
    for batch in batches:
        for pack in batch.to_pylist():
            text, segments, rows = pack["text"], pack["segments"], []
            masks = {s["start"]: s["loss"] for s in segments if s["loss"]}
            starts = [s["start"] for s in segments]
            for leaf in pack["conversations"]:
                own = segments[leaf["segment"]]
                seen = [*((x["start"], x["end"]) for x in own["attends"]), (own["start"], own["end"])]
                whole = "".join(text[a:b] for a, b in seen)
                learnt = [masks[s] for a, b in seen for s in starts[bisect_left(starts, a) : bisect_left(starts, b)] if s in masks]
                turns = [{"role": role, "text": said} for role, said in read_turns(whole)]
                rows.append((leaf["key"], whole, turns, "".join(unescape(text[m["start"] : m["end"]]) for m in learnt)))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def read_packs(packs: DataFrame) -> DataFrame:
    """Every conversation of the packs as its last turn sees it: key, formatted text, turns, and the text under the loss mask."""
    return packs.mapInArrow(_unpacked, "key string, formatted string, turns array<struct<role:string,text:string>>, loss string")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, read back from its pack."""
    packs, keys = format_conversations(conversations)
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digests = read_packs(packs).select(
        "key", F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return keys.join(digests, "key").drop("key")
