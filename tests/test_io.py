import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.sources import csv
from cadastra.sources.registry import text_schema

# Made-up party rows for the test, with the awkward text real extracts carry.
ODD_PARTIES = [
    ("P1", "C1", 'a"b,c', "990000198001011234", "qlr", "0.5\r\n", "0", "1", "1", None, "0", "1"),
    ("P2", "C1", "  padded\t", " 99000019800101123x ", "QLR", "25﹪", "1", "0", "2", "A(50%),B(0.5)；x", "0", None),
    ("P3", None, "多行\r\n名字\r", "９９０", "ywr", "", None, None, None, None, "0", "6"),
    ("P3", None, "多行\r\n名字\r", "９９０", "ywr", "", None, None, None, None, "0", "6"),
    ("P4", "C2", "line\nbreak", None, "ywr", None, "2", "2", "3", "", "0", "7"),
]


def test_quoted_csv_round_trip_is_exact(spark, scratch_dir):
    df = spark.createDataFrame(ODD_PARTIES, text_schema("parties"))
    csv.write_quoted_csv(df.repartition(3), f"{scratch_dir}/p")
    back = csv.csv_scan(spark, f"{scratch_dir}/p", "parties")
    expected = sorted(tuple(None if v == "" else v for v in r) for r in ODD_PARTIES)
    assert sorted(tuple(r) for r in back.collect()) == expected


def test_every_field_is_quoted(spark, scratch_dir):
    df = spark.createDataFrame([("a", None, 'x"y')], "a string, b string, c string")
    csv.write_quoted_csv(df.coalesce(1), f"{scratch_dir}/q")
    text = "".join(r[0] + "\n" for r in spark.read.text(f"{scratch_dir}/q").collect())
    assert text == '"a","","x""y"\n'


def test_load_extract_types(spark, scratch_dir):
    rows = [("M1", "U1", "d", "1", "2016-09-14 10:07:16.5", "2015-02-29 00:00:00.0", None, None,
             None, "C1", "1", " 1,200 ", "12.5")]
    csv.write_quoted_csv(spark.createDataFrame(rows, text_schema("mortgages")), f"{scratch_dir}/m")
    got = csv.load_extract(spark, f"{scratch_dir}/m", "mortgages").collect()[0]
    assert got["start_at"] == dt.datetime(2016, 9, 14, 10, 7, 16, 500000)
    assert got["end_at"] is None and got["amount"] is None and got["max_claim"] == 12.5


def test_single_file_and_stamped_export(spark, scratch_dir):
    df = spark.createDataFrame([("t1", "u1", "1"), ("t1", "u1", "1"), ("t2", None, 'a,"b')],
                               "title_id string, unit_id string, price string")
    run = dt.datetime(2024, 5, 6, 7, 8, 9)
    path = csv.run_stamped_export(df.repartition(4), scratch_dir, "titles_", run)
    assert path.endswith("/titles_20240506070809.csv")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in df.columns])
    assert sorted(tuple(r) for r in csv.read_quoted_csv(spark, path, schema).collect()) == \
        [("t1", "u1", "1"), ("t2", None, 'a,"b')]
    with pytest.raises(FileExistsError):
        csv.run_stamped_export(df, scratch_dir, "titles_", run)
    csv.run_stamped_export(df, scratch_dir, "titles_", run + dt.timedelta(seconds=1))
    files = sorted(r[0] for r in spark.read.text(f"{scratch_dir}/*.csv")
                   .select(F.input_file_name()).distinct().collect())
    assert len(files) == 2
