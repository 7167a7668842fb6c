import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadastra import functions as C
from tests.conftest import rows_of


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_timestamp(spark):
    got = one_col(spark, ["2016-09-14 10:07:16.0", "2016-09-14 10:07:16.5", "2015-02-29 00:00:00.0",
                          "2016-02-30 00:00:00.0", "2016-09-14", "n/a", None], C.parse_timestamp)
    assert got == [dt.datetime(2016, 9, 14, 10, 7, 16), dt.datetime(2016, 9, 14, 10, 7, 16, 500000),
                   None, None, None, None, None]


def test_parse_decimal_and_integer(spark):
    assert one_col(spark, ["100", " 100.0 ", "1,200", "n/a", "待定", ".5", "1e5", None],
                   C.parse_decimal) == [100.0, 100.0, None, None, None, 0.5, None, None]
    assert one_col(spark, ["1", " 1", "1.0", "x", "\t2\r\n", None], C.parse_integer) == [1, 1, None, None, 2, None]


def test_parse_share(spark):
    got = one_col(spark, [None, "0.5", "25﹪", "50", "1/2", "0.5\r\n", "50%", "0.333"], C.parse_share)
    assert got == [1.0, 0.5, 0.25, 50.0, None, 0.5, 0.5, 0.333]


def test_normalize_right_type(spark):
    assert one_col(spark, ["4,6,8", " 4", "18", None, "4,6,8,9", "x"],
                   C.normalize_right_type) == [4, 4, 18, None, None, None]


def test_birth_period_and_year(spark):
    ids = ["990000198001011234", "990000ABCDEF011234", "990000000000011234", "990000189912011234",
           "12345", None, "99000019800"]
    assert one_col(spark, ids, C.birth_period) == [198001, 197001, 197001, 189912, 197001, None, 197001]
    assert one_col(spark, ids, C.birth_year) == [1980, 1970, 1970, 1899, 1970, None, 1980]


def test_time_gap_examples(spark):
    pairs = [("2016-09-14 10:07:16", "2016-09-06 12:03:47", 684209000),
             ("2017-01-17 13:12:15", "2016-12-28 09:56:02", 1739773000),
             ("2016-08-09 09:18:09", "2016-07-18 10:15:53", 1897336000),
             ("2016-03-24 09:17:08", "2016-05-11 14:45:30", 4166902000)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(C.time_gap_ms(C.parse_timestamp("a"), C.parse_timestamp("b"))).collect()]
    assert got == [p[2] for p in pairs]


def test_term_years(spark):
    df = spark.createDataFrame([("2014-05-14 00:00:00", "2044-05-14 00:00:00"),
                                ("2016-04-19 00:00:00", "2046-02-18 00:00:00"),
                                ("2016-01-01 00:00:00", "2016-04-10 00:00:00"),
                                ("2016-01-01 00:00:00", "2013-07-03 12:00:00"),
                                (None, "2016-01-01 00:00:00")], "s string, e string")
    got = [r[0] for r in df.select(C.term_years(C.parse_timestamp("s"), C.parse_timestamp("e"))).collect()]
    # 2013-07-03 12:00 is 912.5 days = -2.5 years before 2016-01-01: halves go up, to -2.
    assert got == [30, 30, 0, -2, None]


def test_text_cleaning(spark):
    assert one_col(spark, ["A\r\nB", "A\r\r\nB", "A\rB\n", None], C.scrub_line_breaks) == \
        ["A B", "A\r B", "A\rB\n", None]
    assert one_col(spark, ["Acme<2017.01.13>", "Bo<2017-1-3>x", "<a.b.c>", None], C.strip_date_tags) == \
        ["Acme", "Box", "<a.b.c>", None]
    assert one_col(spark, ["Ann(0.01%),Bo(40%)", "no digits", "x-3.5y", "7."], C.first_number) == \
        ["0.01", None, "-3.5", "7"]
    assert one_col(spark, [" a,b \t", "a，b", None], C.name_lookup) == ["a，b", "a，b", None]


def test_name_position(spark):
    df = spark.createDataFrame([("Ann(0.01%),Bo(40%)", "Ann"), ("Ann(0.01%),Bo(40%)", "Bo"),
                                ("x", "Cy"), ("x", None)], "note string, name string")
    assert [r[0] for r in df.select(C.name_position("note", "name")).collect()] == [0, 11, -1, None]


def test_round_to_bucket(spark):
    got = one_col(spark, [84.0, 85.0, 86.0, 94.0, 95.0, 96.0, -25.0], C.round_to_bucket, "double")
    assert got == [80.0, 90.0, 90.0, 90.0, 100.0, 100.0, -20.0]


def test_weights(spark):
    df = spark.createDataFrame([("0", "2", "0.25"), ("1", "2", "0.25"), ("2", "2", "0.25"),
                                (None, "2", "0.25"), ("2", "x", "0.25"), ("1", "2", None)],
                               "party_nature string, co_ownership string, share string")
    got = rows_of(df.select(C.ownership_weight("party_nature", "co_ownership"),
                            C.documented_weight("co_ownership", "share")))
    assert got == [(1.0, 0.25), (0.5, 0.25), (2.0, 0.25), (None, 0.25), (None, 0.25), (0.5, None)]


def test_person_keys(spark):
    df = spark.createDataFrame([("Ann,Jr ", " 9900001 \t"), (None, "1"), ("Bo<2017.01.13>", "2")],
                               "name string, id_no string")
    got = rows_of(df.select(*[C.person_key(s) for s in ["owner", "obligor", "lookup", "holder", "plain"]],
                            C.key_id(C.owner_key("name", "id_no"))))
    assert got[0] == ("AnnJr ^ 9900001 \t", "Ann，Jr ^9900001", "Ann，Jr^9900001",
                      " 9900001 \t^Ann,Jr ", "Ann,Jr  9900001 \t", " 9900001 \t")
    assert got[1] == (None,) * 6
    assert got[2][3] == "2^Bo"


def test_java_trim_keeps_inner_text(spark):
    assert one_col(spark, ["\t\r\n x y \x01", "　x"], C.java_trim) == ["x y", "　x"]


@pytest.mark.parametrize("style", ["nope"])
def test_unknown_key_style(style):
    with pytest.raises(ValueError):
        C.person_key(style)


def test_gaps_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2016-03-13 01:00:00", "2016-03-13 03:00:00.5"),
                                    ("2016-03-13 02:30:00", "2016-03-13 02:00:00"),
                                    ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00")], "a string, b string")
        got = [tuple(r) for r in df.select(
            C.millis_between(C.parse_timestamp("a"), C.parse_timestamp("b")),
            C.time_gap_ms(C.parse_timestamp("a"), C.parse_timestamp("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(7200500, 7200500), (-1800000, 1800000), (500, 500)]
