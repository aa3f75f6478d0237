"""Vector codes equal plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from sitereg.llm import vector_codes
from sitereg.llm.vector_codes import Bounds

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain(rows):
    """Codes, errors and codebooks with all distances computed in each round."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], float) * 4096).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, 8, axis=1):
        book = part[:16].copy()
        for turn in range(7):
            squared = ((part[:, None] - book) ** 2).sum(axis=2)
            own = squared.argmin(axis=1)
            for entry in range(len(book) if turn < 6 else 0):
                if (own == entry).any():
                    book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()
        codes.append(own)
        errors = errors + squared.min(axis=1)
        books += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    by_label = {label: sum(int(e) for r, e in zip(rows, errors) if r[2] == label) for label in {r[2] for r in rows}}
    return sorted((r[0], bytes(code.tolist()).hex(), int(e), by_label[r[2]], digest) for r, code, e in zip(rows, np.array(codes).T, errors))


@pytest.mark.parametrize("grid", [None, 4])
def test_codes_equal_plain_rounds(spark, grid):
    """On a coarse grid most distances tie, and many vectors repeat."""
    draw = np.random.default_rng(3)
    made = draw.normal(0, 0.3, (900, 24)) if grid is None else draw.integers(-1, 2, (900, 24)) / grid
    rows = [(i, x.tolist(), None if i % 7 == 0 else i % 3, "mine") for i, x in enumerate(made.astype(np.float32))]
    odd = [(5000, None, 1, None), (5001, [], 1, None), (5002, [None] + [0.5] * 23, 1, None), (5003, [math.nan] * 24, 1, None),
           (5004, [math.inf] * 24, None, None), (5005, [0.0] * 24, 9, None)]
    found = vector_codes.vector_codes(spark.createDataFrame(rows + odd, SCHEMA).repartition(5))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(rows + odd)


def test_few_vectors_and_none(spark):
    rows = [(i, [i / 8] * 16, i, None) for i in range(3)]
    assert sorted(map(tuple, vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA)).collect())) == plain(rows)
    assert vector_codes.vector_codes(spark.createDataFrame([(1, None, 1, None)], SCHEMA)).collect() == []


def test_bounds_save_distances_and_stay_right():
    draw = np.random.default_rng(1)
    x = draw.integers(-4000, 4000, (5000, 8))
    book = x[:16].copy()
    bounds = Bounds.searched(x, book, 4)
    for _ in range(5):
        step = draw.integers(-40, 41, book.shape)
        book = book + step
        bounds = Bounds.unpacked(bounds.packed(), 4).moved(np.sqrt((step ** 2).sum(axis=1)) * 1.000001, 4)
        depth = bounds.settled(x, book)
        assert (bounds.near[:, 0] == ((x[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()
        assert (depth == 0).mean() > 0.5 and (depth > 4).mean() < 0.2
