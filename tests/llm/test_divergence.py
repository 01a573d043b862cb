"""The audit of sources on small made-up rows, against plain Python, and its transducer by itself."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickpath.llm import divergence


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def audited(rows: list[tuple], least: int, top: int) -> list[tuple]:
    documents, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [lower(word) for word in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(words))
        used[lang or "", source or ""].update(words)
    found = []
    for lang, in_documents in documents.items():
        terms = [term for term, n in in_documents.items() if n >= least]
        sources = {source: counts for (of, source), counts in used.items() if of == lang}

        def shares(counts: Counter) -> dict:
            total = sum(counts[term] for term in terms)
            return {term: 1 + 10**9 * (counts[term] + 2) // (total + 2 * len(terms)) for term in terms}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own, common = {source: shares(counts) for source, counts in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, mine in own.items():
            pairs = [(-sum(apart(mine[t], other[t]) for t in terms), name.encode(), name) for name, other in own.items() if name != source]
            marks = [(-apart(mine[t], common[t]), t.encode(), t) for t in terms if sources[source][t] and mine[t] > common[t]]
            found += [(lang, source, "pair", item, -value, rank) for rank, (value, _, item) in enumerate(sorted(pairs), 1)]
            found += [(lang, source, "term", item, -value, rank) for rank, (value, _, item) in enumerate(sorted(marks)[:top], 1)]
    return sorted(found)


def made_up(n: int) -> list[tuple]:
    draw = random.Random(5)
    words = ["Alpha", "beta", "béta", "gamma", "gammas", "文字", "delta9", "ZETA", "eta", "theta", "x" * 300, "🎉"]
    rows = [(" ".join(draw.choices(words, range(1, 13), k=draw.randrange(30))), draw.choice(["en", "fr", None]), f"s{draw.randrange(5)}") for _ in range(n)]
    # Odd rows: no text, no letters, repeated rows, a language without kept terms, a source in one language only.
    return [*rows, (None, None, None), ("", "en", ""), ("1 2 3", "en", "digits"), *[("same same", "en", "s1")] * 5, ("lonely", "xx", "a"), ("word", "xx", "b"), ("long " * 50_000, "fr", "s0")]


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_plain_python(spark, monkeypatch, small):
    if small:  # several transducers, tallies, chunks of terms and blocks of sources
        monkeypatch.setattr(divergence, "BLOCK_BYTES", 40)
        monkeypatch.setattr(divergence, "_CHUNK", 3)
        monkeypatch.setattr(divergence, "_TALLY", 8)
        monkeypatch.setattr(divergence, "_SOURCES", 2)
    rows = made_up(150)
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, term int, ordinal int")
    found = divergence.source_divergence(table, least_documents=4, top=3)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == audited(rows, 4, 3)


def test_empty_table_has_no_sources(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_transducer_numbers_terms_and_shares_endings():
    draw = random.Random(1)
    terms = sorted({bytes(draw.choices(b"abc", k=draw.randrange(1, 7))) + ending for ending in (b"", b"ing", b"ings") for _ in range(300)})
    made = divergence.Transducer.build(terms)
    asked = [*terms, b"abcx", b"d", b"", terms[5] + b"z"]
    data = np.frombuffer(b"".join(asked), np.uint8)
    found = made.ordinals([b""], np.zeros(len(asked), np.int64), data, np.cumsum([0, *map(len, asked)]))
    assert found.tolist() == [*range(len(terms)), -1, -1, -1, -1]
    # No two states of the smallest automaton have the same edges and finality.
    rows = defaultdict(list)
    for edge, target in zip(made.edges.tolist(), made.targets.tolist(), strict=True):
        rows[edge // 256].append((edge % 256, target))
    follows = [(bool(final), *rows[state]) for state, final in enumerate(made.final)]
    assert len(set(follows)) == len(follows)
