"""Lines that several documents share are dropped from all but the first of them."""

import duckdb
import pytest

from cadastra.llm.lines import drop_repeated_lines
from cadastra.llm.queries import REPEATED_LINES_SQL, texts_without_repeated_lines


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_digests_equal_those_of_sql(spark, data_root, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{tables}/documents.parquet'")
    expected = con.execute(REPEATED_LINES_SQL).fetchall()
    found = [tuple(r) for r in texts_without_repeated_lines(spark, f"{data_root}/{tables}").collect()]
    assert sorted(found) == sorted(expected)
    assert any(r[2] for r in found)


def texts(result):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in result.collect()}


def test_lines_are_compared_without_white_space_and_case(spark):
    # Invented notices.
    docs = spark.createDataFrame([
        (3, "own words\n All Rights RESERVED\t\r\nthe end"), (1, "all rights reserved"),
        (2, "ALL RIGHTS RESERVED\nall rights reserved\nÄußerst gut gesagt"), (4, "äußerst gut gesagt\nAll rights reserved"),
        (5, "short one\n"), (6, "short one\n"), (7, None), (8, "")], "doc_id long, text string")
    assert texts(drop_repeated_lines(docs)) == {
        1: ("all rights reserved", 1, 0), 2: ("Äußerst gut gesagt", 3, 2), 3: ("own words\nthe end", 3, 1),
        4: ("äußerst gut gesagt", 2, 1), 5: ("short one\n", 2, 0), 6: ("short one\n", 2, 0), 7: ("", 1, 0), 8: ("", 1, 0)}


def test_rows_without_an_own_id(spark):
    docs = spark.createDataFrame([
        (1, "a shared line\nfirst"), (1, "second\na shared line"), (2, "a shared line"), (2, "a shared line"),
        (None, "a shared line\nthird"), (None, "only without id"), (None, "only without id")], "doc_id long, text string")
    found = sorted((r.doc_id or 9, r.text) for r in drop_repeated_lines(docs).collect())
    assert found == [(1, "a shared line\nfirst"), (1, "second\na shared line"), (2, ""), (2, ""),
                     (9, "only without id"), (9, "only without id"), (9, "third")]


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a shared line", "x", "y", None), (2, "a shared line", "z", "w", 5)],
                                 "doc_id long, text string, lines string, id string, n_dropped int")
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "lines", "id", "n_lines", "n_dropped"]
    assert sorted(tuple(r) for r in found.collect()) == [(1, "a shared line", "x", "y", 1, 0), (2, "", "z", "w", 1, 1)]
    assert drop_repeated_lines(docs.where("false")).count() == 0


def test_more_holders_and_shorter_lines(spark):
    docs = spark.createDataFrame([(n, "abc\nabcdef" if n < 2 else "abcdef") for n in range(4)], "doc_id long, text string")
    assert texts(drop_repeated_lines(docs, shortest=3, holders=3)) == {
        0: ("abc\nabcdef", 2, 0), 1: ("abc", 2, 1), 2: ("", 1, 1), 3: ("", 1, 1)}
