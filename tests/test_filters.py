
from cadastra.operators import filters
from cadastra.operators.linking import enrich_with_default
from cadastra.sources.registry import text_schema


def test_active_and_positive(spark):
    df = spark.createDataFrame([("a", "1", "10"), ("b", " 1 ", "0"), ("c", "1.0", "5"), ("d", None, "-1"),
                                ("e", "2", "1,200"), ("f", "1", " 3.5 ")], "id string, status string, price string")
    assert sorted(r.id for r in filters.active_records(df).collect()) == ["a", "b", "f"]
    assert sorted(r.id for r in filters.positive_values(df, "price").collect()) == ["a", "c", "f"]


def test_party_filters(spark):
    # Made-up parties for the test.
    rows = [("P1", "C1", "Ann", "990000198001011234\t", "qlr", None, None, None, None, None, "0", None),
            ("P2", None, "Bo", "1", "ywr", None, None, None, None, None, "0", "6"),
            ("P3", "C3", "0", "2", "qlr", None, None, None, None, None, "0", " 6"),
            ("P4", "C4", " 0", "００", "QLR", None, None, None, None, None, "0", "7")]
    df = spark.createDataFrame(rows, text_schema("parties"))
    ids = lambda d: sorted(r.party_id for r in d.collect())
    assert ids(filters.valid_parties(df)) == ["P1", "P4"]
    assert ids(filters.valid_parties(df, require_case=False)) == ["P1", "P2", "P4"]
    assert ids(filters.natural_persons(df)) == ["P1", "P3"]
    assert ids(filters.full_length_ids(df)) == ["P1"]
    assert ids(filters.parties_by_role(df, "qlr")) == ["P1", "P3"]
    assert ids(filters.find_person(df, "1980")) == ["P1"]


def test_enrich_with_default(spark):
    left = spark.createDataFrame([("a",), ("b",)], "k string")
    right = spark.createDataFrame([("a", 5, "x")], "k string, n int, note string")
    got = sorted(tuple(r) for r in enrich_with_default(left, right, "k", {"n": 0}).collect())
    assert got == [("a", 5, "x"), ("b", 0, None)]
