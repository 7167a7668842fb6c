"""Lender exposure on a few rows made up for the test."""

from cadastra.plans.lenders import lender_exposure


def test_amounts_count_once_for_each_lender(spark):
    parties = spark.createDataFrame(
        [("c1", "qlr", "Bank", " ab1 "), ("c1", "qlr", "Bank", "AB1"), ("c1", "qlr", None, "X2"), ("c2", "qlr", "Bank", "ab1"),
         ("c2", "ywr", "Person", "P9"), ("c3", "qlr", "Bank", "0"), ("c4", "qlr", "Old", "OLD"), (None, "qlr", "None", "N1")],
        "case_id string, role string, name string, id_no string")
    mortgages = spark.createDataFrame(
        [("c1", "u1", "1", "100", None), ("c1", "u2", " 1", "n/a", "50.5"), ("c2", None, "1", None, "x"),
         ("c3", "u1", "1", "7", None), ("c4", "u1", "2", "9", None), (None, "u1", "1", "3", None)],
        "case_id string, unit_id string, status string, amount string, max_claim string")
    seizures = spark.createDataFrame([("u1", "1"), ("u1", "1"), ("u2", "0"), (None, "1")], "unit_id string, status string")
    found = {tuple(r) for r in lender_exposure(parties, mortgages, seizures).collect()}
    assert found == {("AB1", "Bank", 3, 150.5, 1, 100.0), ("X2", None, 2, 150.5, 1, 100.0)}
