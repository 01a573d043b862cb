"""Near-duplicate vectors on small made-up rows, against a comparison of all pairs."""

import numpy as np
import pytest

from clickpath.llm import vector_dedup

VECTORS = "vec_id long, embedding array<float>, label int, node string"


def made_up() -> list[tuple]:
    """Random vectors, groups of near copies, chains that only others link, exact copies and multiples."""
    draw = np.random.default_rng(4)
    rows = [draw.normal(size=12) for _ in range(60)]
    for _ in range(5):
        middle = draw.normal(size=12)
        rows += [middle + draw.normal(size=12) * 0.25 for _ in range(25)]
    step = draw.normal(size=12)
    for _ in range(20):
        step = step + draw.normal(size=12) * 0.3
        rows.append(step)
    rows += [rows[3]] * 30 + [rows[3] * 7, rows[4] * 1e30, -rows[5]]
    order = draw.permutation(len(rows))
    return [(int(i), [float(np.float32(x)) for x in rows[k]], int(i) % 3 if k < 60 else int(k > 130), "x") for i, k in enumerate(order)]


def linked(rows: list[tuple]) -> dict[int, tuple]:
    ids, labels = np.array([row[0] for row in rows]), np.array([row[2] for row in rows])
    units = np.array([row[1] for row in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    reach = ids.copy()
    while (lower := np.minimum(reach, np.where(near, reach, 10**9).min(axis=1))).tolist() != reach.tolist():
        reach = lower
    return {int(i): (int(n), int(r), bool(i == r)) for i, n, r in zip(ids, near.sum(axis=1), reach)}


@pytest.mark.parametrize("small", [False, True])
def test_links_equal_all_pairs(spark, monkeypatch, small):
    if small:  # many blocks in intervals of several levels
        for name, value in {"BLOCK_BITS": 3, "FAN": 3, "_LEAF": 2}.items():
            monkeypatch.setattr(vector_dedup, name, value)
    rows = made_up()
    want = linked(rows)
    assert max(n for n, *_ in want.values()) >= 30 and len({r for _, r, _ in want.values()}) > 50
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found} == want


def test_odd_vectors_stand_alone(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(i, x, 1, "x") for i, x in enumerate(odd * 2)] + [(90, [1.0, 0.0], None, "x"), (91, [1.0, 0.0], None, "x"), (None, [1.0], 1, "x")]
    rows += [(92, [1.0], 1, "x"), (93, [1.0, 0.0], 1, "x"), (93, [1.0, 0.0], 1, "x")]
    found = sorted(vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect(), key=lambda row: (row.vec_id is None, row.vec_id))
    assert [tuple(row) for row in found[:14]] == [(i, 0, i, True) for i in (*range(12), 90, 91)]
    assert [tuple(row) for row in found[14:]] == [(92, 2, 92, True), (93, 2, 92, False), (93, 2, 92, False), (None, 0, None, True)]
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).isEmpty()
