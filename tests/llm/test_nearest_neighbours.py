"""Neighbour search against brute force, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from stardepot.llm import nearest_neighbours as search
from stardepot.llm.nearest_neighbours import Block, balanced_parts, learn_partitions, nearest, unit_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string, part string"  # extra columns named like results


def brute_force(ids, vectors, queries, k):
    units = unit_vectors(vectors)
    found = {}
    for i in np.flatnonzero(np.isin(ids, queries)):
        scores = (units * units[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != ids[i]]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order[:k]]
    return found


def found_by_query(rows):
    found = {}
    for row in sorted(rows, key=lambda row: (row["query_id"], row["rank"])):
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(found[row["query_id"]])
    return found


def test_search_finds_most_true_neighbours_and_only_true_scores(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((60, 24))
    vectors = (centres[random.integers(0, 60, 6000)] + 0.4 * random.standard_normal((6000, 24))).astype(np.float32)
    vectors[1000:3000] = vectors[7]  # a third of all rows
    ids = np.arange(6000)
    rows = spark.createDataFrame([(i, v.tolist(), "x", "x") for i, v in enumerate(vectors)], SCHEMA)
    got = found_by_query(search.nearest_neighbours(rows, F.col("vec_id") % 50 == 0).collect())
    want = brute_force(ids, vectors.astype(float), ids[::50], 5)
    assert got.keys() == want.keys()
    right = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in want]
    assert np.mean(right) >= 0.9
    assert [i for i, _ in got[1000]] == [7, 1001, 1002, 1003, 1004]
    units = unit_vectors(vectors.astype(float))
    assert all(abs(score - units[q] @ units[i]) < 1e-12 for q, found in got.items() for i, score in found)


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    good = [[1.0, 0.0], [2.0, 0.0], [1.0], [0.0, -1.0], [1e-20, 1e-20]]
    rows = spark.createDataFrame([(i, v, "x", "x") for i, v in enumerate(good + odd)] + [(None, [1.0, 1.0], "x", "x")], SCHEMA)
    got = found_by_query(search.nearest_neighbours(rows, F.col("vec_id") >= 0, k=9).collect())
    assert got.keys() == set(range(5)) and all(len(found) == 4 for found in got.values())
    assert [i for i, _ in got[0]] == [1, 2, 4, 3]
    assert search.nearest_neighbours(rows.limit(0), F.col("vec_id") >= 0).count() == 0
    assert search.nearest_neighbours(rows.where("vec_id = 0"), F.col("vec_id") >= 0).count() == 0


def test_blocks_keep_the_best_of_all_that_pass():
    random = np.random.default_rng(4)
    vectors = random.integers(-2, 3, (400, 3)).astype(float)  # many ties
    vectors[~vectors.any(axis=1)] = 1
    block = Block(np.arange(40), vectors[:40], 7)
    for start in range(0, 400, 33):
        block.meet(np.arange(400)[start : start + 33], vectors[start : start + 33])
    want = brute_force(np.arange(400), vectors, np.arange(40), 7)
    query, found, score = block.best
    for q in range(40):
        assert np.allclose(score[query == q], [s for _, s in want[q]])
        assert q not in found[query == q]


def test_parts_are_balanced_and_follow_the_graph():
    random = np.random.default_rng(3)
    units = unit_vectors(np.repeat(random.standard_normal((16, 12)), 50, axis=0) + 0.1 * random.standard_normal((800, 12)))
    graph = nearest(units, units, 8, apart=True)
    part = balanced_parts(graph, 8)
    assert np.ptp(np.bincount(part, minlength=8)) <= 3
    assert (part[graph] == part[:, None]).mean() > 0.9
    assert learn_partitions(units, 8, 5).probes < 8
