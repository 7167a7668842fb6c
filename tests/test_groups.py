from pyspark.sql import functions as F

from cadastra.operators.groups import attach_group_totals, keep_group_minimum


def test_keep_group_minimum_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 1, "z"), ("b", None, "w"),
                                ("b", 5, "v"), ("hot", 2, "p")] + [("hot", 9, f"q{i}") for i in range(50)],
                               "k string, gap int, id string")
    got = sorted(r["id"] for r in keep_group_minimum(df, ["k"], "gap").collect())
    assert got == ["p", "v", "y", "z"]


def test_attach_group_totals(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0)], "k string, w double")
    got = sorted((tuple(r) for r in attach_group_totals(
        df, ["k"], {"n": F.count("*"), "total": F.sum("w")}).collect()), key=repr)
    assert got == sorted([("a", 1.0, 2, 1.0), ("a", None, 2, 1.0), ("b", 2.0, 1, 2.0)], key=repr)
