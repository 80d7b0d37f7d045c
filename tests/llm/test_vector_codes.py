"""Vector codes against plain rounds without bounds."""

import numpy as np
import pytest

from cardlake.llm import codes

VECTORS = "vec_id long, embedding array<float>, row string, nearest int"


def plain_codes(steps, parts, entries, rounds):
    split = steps.reshape(len(steps), parts, -1)
    books = split[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        distances = ((split[:, :, None] - books[None]) ** 2).sum(3)
        nearest = distances.argmin(2)
        for part, entry in np.ndindex(parts, len(books[0])):
            mine = split[nearest[:, part] == entry, part]
            if last < rounds and len(mine):
                books[part, entry] = mine.sum(0) // len(mine)
    return nearest, distances.min(2).sum(1), books


def test_codes_match_rounds_without_bounds(spark):
    """Clustered vectors with exact ties, repeated rows and unusable ones."""
    draw = np.random.default_rng(2)
    values = (draw.integers(-3, 4, (400, 8)) / 4 + draw.choice([0, 0.01], (400, 8))).astype("float32")
    values[50:90] = values[3]
    rows = [(i, v.tolist(), "r", 7) for i, v in enumerate(values)]
    unusable = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows += [(-1 - i, v, None, None) for i, v in enumerate(unusable)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    found, books = codes.compress_vectors(vectors, parts=4, entries=6, rounds=5)
    nearest, errors, want_books = plain_codes(np.floor(values.astype(float) * 4096).astype(int), 4, 6, 5)
    assert (books == want_books).all()
    got = {r["row"]["vec_id"]: (list(r["code"]), r["error"]) for r in found.collect()}
    assert got == {i: (n.tolist(), e) for i, (n, e) in enumerate(zip(nearest, errors, strict=True))}


def test_bounds_spare_distances_and_never_change_the_result():
    draw = np.random.default_rng(4)
    parts = draw.integers(-1000, 1000, (500, 2, 3))
    history = [draw.integers(-1000, 1000, (2, 5, 3))]
    state = [np.zeros((500, 2), int), np.zeros((500, 2)), np.full((500, 2), -1)]
    for _ in range(6):
        errors = codes.assign_parts(parts, np.array(history), *state)
        distances = ((parts[:, :, None] - history[-1][None]) ** 2).sum(3)
        assert (state[0] == distances.argmin(2)).all() and (errors == distances.min(2)).all()
        history.append(history[-1] + draw.integers(-40, 41, (2, 5, 3)))
    assert (state[2] < 5).any()


def test_few_no_and_uneven_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 2.0], "", 0), (1, [1.0, 2.0], "", 0)], VECTORS)
    found, books = codes.compress_vectors(few, parts=2)
    assert books.shape == (2, 2, 1) and {tuple(r["code"]) for r in found.collect()} == {(0, 0)}
    assert codes.compress_vectors(few.where("vec_id > 5"))[0].count() == 0
    with pytest.raises(ValueError):
        codes.compress_vectors(few, parts=3)
