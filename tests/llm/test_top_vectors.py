"""The best matches of vectors against sorting all scores."""

import math

import pytest
from pyspark.sql import functions as F

from patchscope.llm import queries, top_vectors

SCHEMA = "vec_id long, embedding array<double>, rank int, score string"


def plain_matches(rows, every, k):
    usable = [
        (at, [math.floor(256 * x) for x in vector])
        for at, vector in rows
        if at is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for at, vector in usable:
        if at % every == 0:
            scores = sorted(
                (-sum(a * b for a, b in zip(vector, other)), to) for to, other in usable if to != at and len(other) == len(vector)
            )
            found |= {(at, rank + 1, to, -score) for rank, (score, to) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("lists", [1, 2, 3])
def test_matches_equal_a_full_sort(spark, lists):
    values = [[((at * 37 + place * 11 + at * place) % 23 - 11) / 16 for place in range(8)] for at in range(120)]
    rows = list(enumerate(values))
    # Ties, equal vectors, two other dimensions, one of them alone, large values and vectors without a direction.
    rows += [(at, values[7]) for at in range(120, 128)] + [(130, [0.5, 0.25]), (131, [0.1, -1.0]), (140, [1.0] * 3), (150, [0.0] * 8)]
    rows += [(160, [1e6] * 8), (170, None), (180, [None] * 8), (190, [math.nan] * 8), (200, [math.inf] * 8), (None, values[3])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(5)
    found = top_vectors.best_matches(table, F.col("vec_id") % 10 == 0, k=4, lists=lists)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = [tuple(row) for row in found.collect()]
    expected = plain_matches(rows, 10, 4)
    assert len(got) == len(expected) and set(got) == expected


def test_repeated_rows_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], 1, "x"), (0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [0.5, 0.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(row) for row in top_vectors.best_matches(table, F.col("vec_id") == 0, k=3).collect()}
    assert found == {(0, 1, 1, 65536), (0, 2, 1, 65536), (0, 3, 2, 32768)}
    huge = spark.createDataFrame([(0, [1e300, 1.0], 1, "x"), (1, [1e300, 2.0], 1, "x")], SCHEMA)
    assert top_vectors.best_matches(huge, F.col("vec_id") == 0).select("vec_id").collect()[0].vec_id == 1
    assert top_vectors.best_matches(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_queries_are_not_broadcast(spark, capsys):
    table = spark.createDataFrame([(at, [at / 8, 1.0], 1, "x") for at in range(40)], SCHEMA)
    top_vectors.best_matches(table, F.col("vec_id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_query_on_a_table_folder(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert {tuple(row) for row in queries.top_scores(spark, folder).collect()} == plain_matches(rows, 50, 5)
