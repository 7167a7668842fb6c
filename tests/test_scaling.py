import pytest

from cadastra.operators.scaling import min_max_scale, min_max_scale_vectors


def test_vectors_example(spark):
    df = spark.createDataFrame([(1, [1.0, 0.1, -1.0]), (2, [2.0, 1.1, 1.0]), (3, [3.0, 10.1, 3.0]),
                                (4, None), (5, [1.0, None, 2.0]), (6, [9.0, 9.0])],
                               "vec_id long, embedding array<double>")
    got = {r[0]: r[1] for r in min_max_scale_vectors(df, "vec_id", "embedding").collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == [0.0, 0.0, 0.0]
    assert got[2] == pytest.approx([0.5, 0.1, 0.5])
    assert got[3] == [1.0, 1.0, 1.0]


def test_constant_dimension_is_half(spark):
    df = spark.createDataFrame([(1, [5.0, 1.0]), (2, [5.0, 3.0])], "vec_id long, embedding array<double>")
    got = {r[0]: r[1] for r in min_max_scale_vectors(df, "vec_id", "embedding").collect()}
    assert got == {1: [0.5, 0.0], 2: [0.5, 1.0]}


def test_columns_drop_nulls_and_scale(spark):
    df = spark.createDataFrame([(1, 10.0, 3.0), (0, 20.0, 3.0), (1, 15.0, 3.0), (0, None, 1.0)],
                               "seized int, a double, b double")
    got = sorted(tuple(r) for r in min_max_scale(df, ["a", "b"]).collect())
    assert got == [(0, 1.0, 0.5), (1, 0.0, 0.5), (1, 0.5, 0.5)]
