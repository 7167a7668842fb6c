import pytest
from pyspark.sql import functions as F

from cadastra.operators import merge, quality
from cadastra.operators.merge import merge_by_key, read_keyed_table, update_by_key, write_keyed_table
from cadastra.sources.registry import text_schema


def test_merge_replaces_adds_and_is_idempotent(spark, scratch_dir):
    stored = spark.createDataFrame([("C1", "1"), ("C2", "1"), ("C3", "0")], "case_id string, status string")
    path = f"{scratch_dir}/cases"
    write_keyed_table(stored, path, "case_id", buckets=4)
    changes = spark.createDataFrame([("C2", "2"), ("C9", "1")], "case_id string, status string")
    merge_by_key(spark, path, changes, "case_id", buckets=4)
    first = sorted(read_keyed_table(spark, path).collect())
    merge_by_key(spark, path, changes, "case_id", buckets=4)
    assert sorted(read_keyed_table(spark, path).collect()) == first
    assert [tuple(r) for r in first] == [("C1", "1"), ("C2", "2"), ("C3", "0"), ("C9", "1")]


def test_merge_keeps_the_tables_buckets_and_rejects_repeated_keys(spark, scratch_dir):
    path = f"{scratch_dir}/cases"
    write_keyed_table(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")), path, "k", buckets=16)
    changes = spark.range(90, 110).select(F.col("id").alias("k"), F.lit("new").alias("v"))
    with pytest.raises(ValueError, match="16 buckets"):
        merge_by_key(spark, path, changes, "k", buckets=8)
    with pytest.raises(ValueError, match="equal k"):
        merge_by_key(spark, path, changes.unionAll(changes), "k")
    merge_by_key(spark, path, changes, "k")
    assert dict(read_keyed_table(spark, path).collect()) == {k: "old" if k < 90 else "new" for k in range(110)}


def folders(spark, path):
    return merge._latest(spark, path).folders


def test_changes_write_only_the_buckets_they_touch(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_keyed_table(spark.range(100).select("id", F.lit(0).alias("v")), path, "id", buckets=8)
    before = folders(spark, path)
    merge_by_key(spark, path, spark.range(1).select("id", F.lit(1).alias("v")), "id")
    changed = [b for b, folder in folders(spark, path).items() if folder != before[b]]
    assert len(changed) == 1
    update_by_key(spark, path, spark.range(3), "id", {"v": F.lit(5)}, F.col("v") == 0)
    assert dict(read_keyed_table(spark, path).where("id < 4").collect()) == {0: 1, 1: 5, 2: 5, 3: 0}
    before = folders(spark, path)
    update_by_key(spark, path, spark.range(3), "id", {"v": F.lit(5)}, F.col("v") == 0)
    update_by_key(spark, path, spark.range(200, 300), "id", {"v": F.lit(5)}, F.lit(True))
    assert folders(spark, path) == before
    assert read_keyed_table(spark, path).count() == 100


def test_a_merge_that_breaks_off_changes_nothing(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    write_keyed_table(spark.range(10).select("id", F.lit("old").alias("v")), path, "id", buckets=2)
    changes = spark.range(5, 15).select("id", F.lit("new").alias("v"))

    def lost(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as broken:
        broken.setattr(merge.files, "list_folders", lambda spark, folder: lost() if "/rows/" in folder else ["1"])
        with pytest.raises(OSError):
            merge_by_key(spark, path, changes, "id")
    assert dict(read_keyed_table(spark, path).collect()) == dict.fromkeys(range(10), "old")
    merge_by_key(spark, path, changes, "id")
    assert dict(read_keyed_table(spark, path).collect()) == {k: "old" if k < 5 else "new" for k in range(15)}


def test_null_keys_and_empty_tables(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    rows = spark.createDataFrame([(None, "a"), ("k", "b")], "key string, v string")
    merge_by_key(spark, path, rows.where("false"), "key")
    assert read_keyed_table(spark, path).count() == 0
    for _ in range(2):
        merge_by_key(spark, path, rows, "key")
    assert sorted(r.v for r in read_keyed_table(spark, path).collect()) == ["a", "b"]


def test_quality_report_and_quarantine(spark):
    # Made-up title rows with unparseable prices for the test.
    rows = [("T1", "U1", "C1", None, "1,200", "1"), ("T1", "U1", "C1", None, "1,200", "1"),
            ("T2", None, "C2", None, "待定", "1"), ("T3", "U3", "C9", None, "100.00", None)]
    titles = spark.createDataFrame(rows, text_schema("titles"))
    report = {(r["column_name"]): r for r in quality.quality_report({"titles": titles}).collect()}
    assert report["price"]["unparseable_count"] == 3 and report["price"]["row_count"] == 4
    assert report["unit_id"]["null_count"] == 1 and report["status"]["unparseable_count"] == 0
    assert all(r["duplicate_rows"] == 1 for r in report.values())
    bad = sorted(tuple(r) for r in quality.quarantine_rows(titles, "titles").collect())
    assert bad == [("titles", "T1", "price", "1,200")] * 2 + [("titles", "T2", "price", "待定")]
    clean = quality.clean_rows(titles, "titles").collect()
    assert [(r["title_id"], r["price"]) for r in clean] == [("T3", 100.0)]


def test_orphans(spark):
    cases = spark.createDataFrame([("C1",)], "case_id string")
    empty = {t: spark.createDataFrame([], text_schema(t)) for t in
             ["parties", "titles", "mortgages", "seizures"]}
    links = spark.createDataFrame([("L1", "C1", "q", "OLD", "1", None), ("L2", None, "q", "C1", "1", None)],
                                  text_schema("case_links"))
    full_cases = cases.select("case_id", *[F.lit(None).cast("string").alias(c)
                                           for c in text_schema("cases").fieldNames()[1:]])
    got = quality.orphan_references({"cases": full_cases, "case_links": links, **empty}).collect()
    assert [tuple(r) for r in got] == [("case_links", "prior_case_id", "L1", "OLD")]


def test_orphans_repeat_with_their_rows_and_need_one_join(spark, scratch_dir):
    rows = {"cases": [("C1",), ("C1",), (None,)], "parties": [("P1", "C1"), ("P2", "X"), ("P2", "X"), ("P3", None), (None, "")],
            "titles": [("T1", "c1")], "mortgages": [("M1", "C1 ")], "seizures": [],
            "case_links": [("L1", "X", "C1"), ("L2", "Y", "Z"), ("L2", "Y", "Z"), ("L3", None, None)]}
    columns = {"cases": ["case_id"], "case_links": ["link_id", "case_id", "prior_case_id"]}
    tables = {}
    for name, values in rows.items():
        own = columns.get(name, ["row_id", "case_id"])
        spark.createDataFrame(values, ", ".join(f"{c} string" for c in own)).write.parquet(f"{scratch_dir}/{name}")
        tables[name] = spark.read.parquet(f"{scratch_dir}/{name}")
    found = quality.orphan_references(tables)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("parties", "case_id", "P2", "X"), ("parties", "case_id", "P2", "X"), ("parties", "case_id", None, ""),
        ("titles", "case_id", "T1", "c1"), ("mortgages", "case_id", "M1", "C1 "), ("case_links", "case_id", "L1", "X"),
        *[("case_links", "case_id", "L2", "Y"), ("case_links", "prior_case_id", "L2", "Z")] * 2], key=str)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") == 1 and plan.count("Relation [") == len(tables)
