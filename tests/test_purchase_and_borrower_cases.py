"""Hand-built registry rows for the purchase and borrower edge cases.  All
people, ids and numbers are made up for the test."""

import pytest

from cadastra.plans.borrowers import borrower_features
from cadastra.plans.purchases import purchase_risk
from cadastra.sources.registry import text_schema


def case(cid, right, unit, done, status="1"):
    return (cid, "n", right, "1", "0", status, "1", done, "s", "1", unit, None, "T", "W",
            None, None, None, None)


def party(pid, cid, name, id_no, role):
    return (pid, cid, name, id_no, role, None, "0", "0", "1", None, "0", "1")


def mortgage(mid, unit, cid, start, end, amount):
    return (mid, unit, "d", "1", start, end, None, None, None, cid, "1", amount, None)


@pytest.fixture()
def registry(spark):
    cases = [case("P1", "4", "U1", "2016-01-10 00:00:00.0"),
             case("M1", "18", "U1", "2016-01-11 00:00:00.0"),   # nearest, but its loan has no start
             case("M2", "18", "U1", "2016-01-08 00:00:00.0")]
    titles = [("T1", "U1", "P1", None, "1500000", "1"), ("T2", "U2", "P2", None, "1500000", "1"),
              ("T3", "U3", "P3", None, "1000000", "1")]
    thirty = ("2016-01-08 00:00:00.0", "2046-01-08 00:00:00.0")
    mortgages = [mortgage("D1", "U1", "M1", None, thirty[1], "100"),
                 mortgage("D2", "U1", "M2", *thirty, "100"),
                 mortgage("D3", "U1", "M3", *thirty, "100.0"),     # same loan, spelled differently
                 mortgage("D4", "U2", "M4", *thirty, "100"),
                 mortgage("D5", "U3", "M5", "2016-01-01 00:00:00.0", "2016-04-10 00:00:00.0", "50")]
    parties = [party("A1", "P1", "Ann", "ID-A", "qlr"), party("A2", "M1", "Ann", "ID-A", "ywr"),
               party("A3", "M2", "Ann", "ID-A", "ywr"), party("A4", "M3", "Ann", "ID-A", "ywr"),
               party("B1", "P2", "Bo", "ID-B", "qlr"), party("B2", "M4", "Bo", "ID-B", "ywr"),
               party("C1", "P3", "Cy", "ID-C", "qlr"), party("C2", "M5", "Cy", "ID-C", "ywr")]
    seizures = [("S1", "U1", None, "1", None, "2017-01-01 00:00:00.0", None, "X1", "2", "0"),
                ("S2", "U1", None, "1", None, "2018-01-01 00:00:00.0", None, "X2", "2", "0")]
    mk = lambda rows, t: spark.createDataFrame(rows, text_schema(t))
    return (mk(cases, "cases"), mk(parties, "parties"), mk(titles, "titles"),
            mk(mortgages, "mortgages"), mk(seizures, "seizures"))


def test_purchase_risk_edge_cases(registry):
    cases, parties, titles, mortgages, seizures = registry
    rows = [tuple(r) for r in purchase_risk(cases, mortgages, titles, seizures).collect()]
    assert len(rows) == 1
    case_id, seized, unit, price_to_loan, annual_ratio, mortgage_case = rows[0]
    assert (case_id, seized, unit, mortgage_case) == ("P1", 1, "U1", "M2")
    assert price_to_loan == pytest.approx(1.5) and annual_ratio == pytest.approx(0.05)


def test_borrower_feature_edge_cases(registry):
    cases, parties, titles, mortgages, seizures = registry
    rows = sorted((tuple(r) for r in borrower_features(parties, titles, mortgages, seizures).collect()),
                  key=repr)
    assert len(rows) == 2
    (s1, ratio1, yearly1, w1, n1), (s2, ratio2, yearly2, w2, n2) = sorted(rows, key=lambda r: r[1])
    assert (s1, ratio1, w1, n1) == (0, 15000.0, 1.0, 1) and yearly1 == pytest.approx(100 / 30)
    assert (s2, ratio2, yearly2, w2, n2) == (0, 20000.0, None, 1.0, 1)
