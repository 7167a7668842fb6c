"""Conditions that split a database read."""

from cadastra.functions.parse import parse_timestamp


def test_times_before_a_line_break_do_not_parse(spark):
    # Made-up times with a line break at the end.
    rows = spark.createDataFrame([("2016-01-01 00:00:00",), ("2016-01-01 00:00:00\n",), ("2016-01-01 00:00:00\r\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [False, True, True]
