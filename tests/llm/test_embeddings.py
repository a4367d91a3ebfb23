import numpy as np
import pytest

from reviewrec.llm.embeddings import Grid, embedding_duplicates, linked_groups, unit

SCHEMA = "vec_id bigint, embedding array<float>, vector string, content int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


def families(seed, singles=300, size=64):
    """Made-up vectors: lone ones, and families around a centre whose members lie near the limit."""
    draw = np.random.default_rng(seed)
    lone = list(draw.normal(size=(singles, size)))
    for members, noise in ((2, 0.2), (5, 0.15), (40, 0.1), (60, 0.22)):
        centre = unit(draw.normal(size=(1, size)))[0]
        lone += [centre + noise * unit(draw.normal(size=(1, size)))[0] for _ in range(members)]
    order = draw.permutation(len(lone))
    return [(int(i), np.float32(lone[j]).tolist()) for i, j in enumerate(order)]


def brute_force(rows, similarity=0.95):
    vectors = unit(np.array([v for _, v in rows], np.float64))
    linked = vectors @ vectors.T >= similarity
    np.fill_diagonal(linked, False)
    return {rows[i][0]: (int(linked[i].sum()), rows[g][0]) for i, g in enumerate(linked_groups(linked))}


def result(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("cell_rows", [16, 4096])
def test_equals_brute_force(spark, cell_rows):
    rows = families(1)
    expected, found = brute_force(rows), result(embedding_duplicates(table(spark, rows), cell_rows=cell_rows))
    assert found.keys() == expected.keys()
    links = sum(n for n, _ in expected.values())
    assert links > 1000
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, _ in found.values()) >= 0.97 * links
    assert sum(found[i] == expected[i] for i in expected) >= 0.95 * len(expected)


def test_groups_named_by_smallest_id():
    linked = np.zeros((6, 6), bool)
    for a, b in ((0, 3), (3, 5), (1, 4)):
        linked[a, b] = linked[b, a] = True
    assert linked_groups(linked).tolist() == [0, 1, 2, 0, 1, 0]


def test_walk_covers_the_wanted_share_of_neighbours():
    draw = np.random.default_rng(5)
    sample = unit(draw.normal(size=(2000, 32)))
    grid = Grid(sample, 8, 0.95, 0.99)
    near = unit(sample + 0.2 * unit(draw.normal(size=sample.shape)))
    home = grid.cells(near)[0]
    _, rows, cells = grid.cells(sample)
    visited = set(zip(rows.tolist(), cells.tolist()))
    assert np.mean([(i, cell) in visited for i, cell in enumerate(home.tolist())]) >= 0.98
    assert len(visited) < 0.5 * len(sample) * 64


def test_odd_vectors(spark):
    one, inf, nan = [1.0, 2.0, 3.0], float("inf"), float("nan")
    rows = [(7, one), (3, one), (9, [2.0, 4.0, 6.0]), (9, one), (1, None), (2, []), (4, [0.0] * 3), (5, [1.0, None, 1.0]),
            (6, [inf, 1.0, 1.0]), (8, [nan, 1.0, 1.0]), (10, [1.0, 2.0]), (11, [5.0]), (12, [1e-38, 2e-38, 3e-38]), (None, one)]
    got = sorted(tuple(r) for r in embedding_duplicates(table(spark, rows)).filter("vec_id is not null").collect())
    together = {3: 1, 7: 1, 9: 2, 12: 1}
    expected = []
    for i, _ in rows:
        if i is not None:
            expected.append((i, 4, 3, i == 3) if i in together else (i, 0, i, True))
    assert got == sorted(expected)
    lost = embedding_duplicates(table(spark, rows)).filter("vec_id is null").collect()
    assert [tuple(r) for r in lost] == [(None, 0, None, False)]


def test_empty_table(spark):
    assert embedding_duplicates(table(spark, [])).collect() == []
