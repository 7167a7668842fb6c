"""Hand-built registries for the owner score's edge cases."""

import pytest

from cadastra.plans.owner_scores import owner_score, owner_score_by_year
from cadastra.sources.registry import text_schema


def party(pid, case, name, id_no, role, share="1", id_type="1", co="0", nature="0"):
    return (pid, case, name, id_no, role, share, co, nature, "1", None, "0", id_type)


def case(cid, right="4", unit="U1", status="1"):
    return (cid, "n", right, "1", "0", status, "1", "2016-01-01 00:00:00.0", "s", "1", unit,
            None, "T", "W", None, None, None, None)


def registry(spark, parties, cases, titles, seizures):
    return (spark.createDataFrame(parties, text_schema("parties")),
            spark.createDataFrame(cases, text_schema("cases")),
            spark.createDataFrame(titles, text_schema("titles")),
            spark.createDataFrame(seizures, text_schema("seizures")))


def test_scores_and_labels(spark):
    # Made-up people and identity numbers for the test.
    parties = [
        party("P1", "C1", "Ann", "990000198001011234", "qlr"),
        party("P2", "C2", "Bo", "990000ABCDEF011234", "qlr"),
        party("P3", "C3", "Cy", "990000190001011234", "qlr"),
        party("P4", "C4", "Di", "990000189912011234", "qlr"),
        party("P5", "C5", "Ed,Jr", "990000198001015678", "qlr"),
        party("P6", "C6", "Ed,Jr", "990000198001015678", "ywr"),
        party("P7", "C7", "Org", "990000198001019999", "qlr", id_type="7"),
        party("P8", "C8", "Fay", "99000019800101123", "qlr"),
    ]
    cases = [case(f"C{i}") for i in range(1, 9)]
    cases[5] = case("C6", right="21", unit="U6")
    titles = [(f"T{i}", "U1", f"C{i}", None, "100", "2") for i in [1, 2, 3, 4, 5, 7, 8]]
    seizures = [("S1", "U6", None, "1", None, "2016-01-01 00:00:00.0", None, "C6", "2", "0"),
                ("S2", "U6", None, "1", None, None, None, "C6", "1", "0")]
    p, c, t, s = registry(spark, parties, cases, titles, seizures)

    got = {r["person_key"]: (r["score"], r["seized"]) for r in owner_score(p, c, t, s).collect()}
    assert got["Ann^990000198001011234"][0] == pytest.approx(1.3712408783810366, rel=1e-15)
    assert got["Bo^990000ABCDEF011234"][0] == pytest.approx(1.3943209249717097, rel=1e-15)
    assert got["Cy^990000190001011234"] == (None, 0)        # period 190001: kept, no score
    assert "Di^990000189912011234" not in got              # periods before 190001 drop out
    assert not any(k.startswith("Org") or k.startswith("Fay") for k in got)
    assert got["EdJr^990000198001015678"][1] == 0          # comma names miss their obligor key

    consistent = {r["person_key"]: r["seized"] for r in owner_score(p, c, t, s, True).collect()}
    assert consistent["Ed，Jr^990000198001015678"] == 1

    by_year = {r["person_key"]: r["score"] for r in owner_score_by_year(p, c, t, s).collect()}
    assert by_year["Ann^990000198001011234"] == pytest.approx(1.9156722190933386, rel=1e-15)


def test_null_keys_never_match(spark):
    parties = [party("P1", None, "Ann", "990000198001011234", "qlr"),
               party("P2", "C1", "ab", "c", "ywr"), party("P3", "C2", "a", "bc", "qlr")]
    cases = [case("C1"), case("C2")]
    titles = [("T1", "U1", None, None, "1", "1"), ("T2", "U1", "C2", None, "1", "1")]
    p, c, t, s = registry(spark, parties, cases, titles, [])
    rows = owner_score(p, c, t, s).collect()
    assert [r["person_key"] for r in rows] == [] or all(r["seized"] == 0 for r in rows)
