import time

from cadastra.operators.linking import case_seizure_flag
from cadastra.sources.csv import write_quoted_csv
from cadastra.sources.registry import read_table
from cadastra.streaming import jobs as streams


def test_case_ingest_survives_restart(spark, data_root, scratch_dir):
    cases = read_table(spark, f"{data_root}/sf0.001", "cases")
    src = f"{scratch_dir}/in"
    write_quoted_csv(cases.repartition(3), src, mode="append")
    streams.ingest_cases(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1)
    streams.ingest_cases(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert out.count() == cases.count()
    assert dict(out.dtypes)["completed_at"] == "timestamp_ntz"
    write_quoted_csv(cases.limit(5).repartition(1), src, mode="append")  # a new file arrives
    streams.ingest_cases(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == cases.count() + 5


def test_party_dedupe_across_batches(spark, data_root, scratch_dir):
    parties = read_table(spark, f"{data_root}/odd", "parties")
    src = f"{scratch_dir}/in"
    write_quoted_csv(parties.repartition(3), src, mode="append")
    streams.dedupe_parties(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1)
    write_quoted_csv(parties.sample(0.3, seed=1).repartition(2), src, mode="append")  # late copies
    streams.dedupe_parties(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert out.count() == parties.select("party_id").distinct().count()
    assert out.select("party_id").distinct().count() == out.count()


def test_seizure_flags_equal_batch_labels(spark, data_root, scratch_dir):
    cases = read_table(spark, f"{data_root}/sf0.01", "cases")
    seizures = read_table(spark, f"{data_root}/sf0.01", "seizures")
    src = f"{scratch_dir}/in"
    write_quoted_csv(seizures.repartition(3), src, mode="append")
    streams.track_seizure_flags(spark, cases, src, f"{scratch_dir}/flags", f"{scratch_dir}/ck",
                                max_files_per_trigger=1)
    streams.track_seizure_flags(spark, cases, src, f"{scratch_dir}/flags", f"{scratch_dir}/ck")
    got = sorted(streams.current_seizure_flags(spark, f"{scratch_dir}/flags").collect())
    assert got == sorted(case_seizure_flag(cases, seizures).collect())


def test_seizure_flags_stopped_mid_stream_resume(spark, data_root, scratch_dir):
    cases = read_table(spark, f"{data_root}/odd", "cases")
    seizures = read_table(spark, f"{data_root}/odd", "seizures")
    src, flags = f"{scratch_dir}/in", f"{scratch_dir}/flags"
    write_quoted_csv(seizures.repartition(5), src, mode="append")
    q = streams.track_seizure_flags(spark, cases, src, flags, f"{scratch_dir}/ck", wait=False, max_files_per_trigger=1)
    deadline = time.time() + 120
    while q.isActive and q.lastProgress is None and time.time() < deadline:
        time.sleep(0.05)
    q.stop()
    expected = dict(case_seizure_flag(cases, seizures).collect())
    partial = dict(streams.current_seizure_flags(spark, flags).collect())
    assert partial.keys() == expected.keys() and all(partial[c] <= expected[c] for c in partial)
    streams.track_seizure_flags(spark, cases, src, flags, f"{scratch_dir}/ck")
    write_quoted_csv(seizures.repartition(1), src, mode="append")  # copies that arrive late
    streams.track_seizure_flags(spark, cases, src, flags, f"{scratch_dir}/ck")
    found = streams.current_seizure_flags(spark, flags)
    assert found.count() == len(expected) and dict(found.collect()) == expected


def test_ingest_stopped_mid_stream_resumes_exactly(spark, data_root, scratch_dir):
    cases = read_table(spark, f"{data_root}/sf0.01", "cases")
    src = f"{scratch_dir}/in"
    write_quoted_csv(cases.repartition(6), src, mode="append")
    q = streams.ingest_cases(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck",
                             wait=False, max_files_per_trigger=1)
    deadline = time.time() + 120
    while q.isActive and q.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    partial = spark.read.parquet(f"{scratch_dir}/out").count()
    streams.ingest_cases(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert partial <= cases.count()
    assert out.count() == cases.count()
    assert out.select("case_id").distinct().count() == cases.count()
