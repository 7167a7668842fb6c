import math

import pytest

from cadastra.operators.sampling import approx_stratified_sample, stratified_sample_exact


def labelled(spark, n1, n0, dup=False):
    rows = [(f"a{i}", 1) for i in range(n1)] + [(f"b{i}", 0) for i in range(n0)]
    if dup:
        rows += [("b1", 0)] * 5
    return spark.createDataFrame(rows, "id string, label int")


def test_exact_sizes(spark):
    df = labelled(spark, 7, 250)
    out = stratified_sample_exact(df, "label", {1: 1.0, 0: 0.01}, seed=100)
    counts = dict(out.groupBy("label").count().collect())
    assert counts == {1: 7, 0: 3}
    assert out.join(df, ["id", "label"], "left_anti").count() == 0
    assert out.select("id").distinct().count() == 10


@pytest.mark.parametrize("frac", [0.07, 0.5, 0.0, 1.0])
def test_sizes_follow_double_arithmetic(spark, frac):
    df = labelled(spark, 100, 1000)
    out = stratified_sample_exact(df, "label", {1: frac, 0: frac}, seed=3)
    counts = dict(out.groupBy("label").count().collect())
    assert counts.get(1, 0) == math.ceil(100 * frac)
    assert counts.get(0, 0) == math.ceil(1000 * frac)


def test_same_rows_under_any_partitioning(spark):
    df = labelled(spark, 50, 5000, dup=True)
    a = stratified_sample_exact(df.repartition(1), "label", {1: 1.0, 0: 0.01}, seed=1)
    b = stratified_sample_exact(df.repartition(13, "id"), "label", {1: 1.0, 0: 0.01}, seed=1)
    assert sorted(a.collect()) == sorted(b.collect())
    c = stratified_sample_exact(df, "label", {1: 1.0, 0: 0.01}, seed=2)
    assert sorted(a.collect()) != sorted(c.collect())


def test_unlisted_class_fails(spark):
    df = labelled(spark, 3, 3).union(spark.createDataFrame([("z", 2)], "id string, label int"))
    with pytest.raises(Exception, match="no sampling fraction"):
        stratified_sample_exact(df, "label", {1: 1.0, 0: 0.5}, seed=1).collect()


def test_approx_sample_keeps_class_one_and_bounds_class_zero(spark):
    df = labelled(spark, 40, 20000)
    out = approx_stratified_sample(df, "label", {1: 1.0, 0: 0.01}, seed=100)
    counts = dict(out.groupBy("label").count().collect())
    assert counts[1] == 40
    n0 = 20000
    assert abs(counts[0] - 0.01 * n0) <= 4 * math.sqrt(n0 * 0.01 * 0.99) + 1
