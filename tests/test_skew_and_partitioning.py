"""Results under a hot key and under different shuffle partitionings."""

import datetime as dt
import math
import random
from collections import Counter

import duckdb
import pytest

from cadastra.plans import holdings, owner_scores, purchases
from cadastra.plans.oracles import PURCHASE_RISK_SQL
from cadastra.sources.registry import LAYOUTS, load_registry, text_schema


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def hot_registry(seed=11):
    """A made-up registry where unit HOT holds a third of all cases and
    mortgages, with same-second combination loans and ties."""
    rng = random.Random(seed)
    base = dt.datetime(2015, 1, 1)
    cases, mortgages, titles, seizures = [], [], [], []

    def stamp(minutes):
        return (base + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S.0")

    for i in range(900):
        unit = "HOT" if i % 3 == 0 else f"U{i % 40}"
        when = stamp(rng.randint(0, 60 * 24 * 400))
        if i % 2 == 0:
            cases.append((f"P{i}", "n", rng.choice(["4", "6", "8", "4,6,8", " 4"]), "1", "0",
                          rng.choice(["1", "0"]), "1", when, "s", "1", unit, None, "T", "W",
                          None, None, None, None))
            titles.append((f"T{i}", unit, f"P{i}", None, rng.choice(["1000000", "0", "n/a", "2500000.00"]),
                           "1"))
        else:
            cases.append((f"M{i}", "n", "18", "1", "0", "1", "1", when, "s", "1", unit, "1", "T",
                          "W", None, None, None, None))
            for j in range(1 + (i % 7 == 1)):  # some combination loans at the same second
                mortgages.append((f"D{i}-{j}", unit, "x", "1", "2015-01-01 00:00:00.0",
                                  stamp(rng.randint(0, 60 * 24 * 365 * 30)), None, None, None,
                                  f"M{i}", "1", str(rng.choice([0, 50, 100, 120.5])), None))
    seizures.append(("S1", "HOT", None, "1", None, None, None, "P0", "1", "0"))
    return {"cases": cases, "mortgages": mortgages, "titles": titles, "seizures": seizures}


def test_purchase_risk_with_a_hot_unit(spark):
    tables = hot_registry()
    dfs = {t: spark.createDataFrame(rows, text_schema(t)) for t, rows in tables.items()}
    got = purchases.purchase_risk(dfs["cases"], dfs["mortgages"], dfs["titles"], dfs["seizures"])
    con = duckdb.connect()
    for t, rows in tables.items():
        cols = ", ".join(f"{c} VARCHAR" for c in LAYOUTS[t])
        con.execute(f"CREATE TABLE {t} ({cols})")
        if rows:
            con.executemany(f"INSERT INTO {t} VALUES ({', '.join('?' * len(LAYOUTS[t]))})", rows)
    expected = Counter(map(_norm, con.execute(PURCHASE_RISK_SQL).fetchall()))
    got_rows = Counter(_norm(tuple(r)) for r in got.collect())
    assert got_rows == expected
    assert sum(1 for r in got_rows.elements() if r[2] == "HOT") > 0


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partitioning(spark, data_root, partitions):
    r = load_registry(spark, f"{data_root}/odd")

    def run():
        return [sorted(map(_norm, map(tuple, df.collect())), key=repr) for df in [
            purchases.purchase_risk(r.cases, r.mortgages, r.titles, r.seizures),
            owner_scores.owner_score(r.parties, r.cases, r.titles, r.seizures),
            holdings.holdings_per_case(r.parties, r.titles)]]

    before = run()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert before == after


@pytest.fixture()
def small_skew(spark):
    """Broadcasts off and skew thresholds that small tables exceed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def made_up_parties(spark, role, id_no):
    """Party rows, two thirds of which name one fund."""
    rows = []
    for i in range(12000):
        name, idn = ("Fund", id_no) if i % 3 else (f"N{i}", f"ID{i}")
        rows.append((f"P{i}", f"C{i}", name, idn, role, None, "0", "0", "1", None, "0", "1"))
    return spark.createDataFrame(rows, text_schema("parties"))


def test_a_hot_holder_is_split_over_tasks(spark, small_skew):
    parties = made_up_parties(spark, "qlr", "ORG1")
    titles = spark.createDataFrame([(f"T{i}", "U", f"C{i}", None, "1", "1")
                                    for i in range(0, 12000, 2)], text_schema("titles"))
    df = holdings.holdings_per_case(parties, titles)
    got = df.collect()
    hot_rows = sum(1 for i in range(12000) if i % 3)
    hot_titles = sum(1 for i in range(0, 12000, 2) if i % 3)
    assert sum(1 for r in got if r["title_count"] == hot_titles) == hot_rows
    assert "SortMergeJoin(skew=true)" in final_plan(df)


def test_a_hot_obligor_is_split_over_tasks(spark, small_skew):
    fund = "110101198001011234"  # an invented number
    holders = made_up_parties(spark, "qlr", fund).limit(12)
    parties = made_up_parties(spark, "ywr", fund).unionAll(holders)
    cases = spark.createDataFrame([tuple({"case_id": f"C{i}", "right_type": "4", "unit_id": "U"}.get(c) for c in LAYOUTS["cases"])
                                   for i in range(12)], text_schema("cases"))
    titles = spark.createDataFrame([(f"T{i}", "U", f"C{i}", None, "1", "1") for i in range(12)], text_schema("titles"))
    seizures = spark.createDataFrame([], text_schema("seizures"))
    df = owner_scores.owner_score_by_year(parties, cases, titles, seizures)
    # One obligor's rows are nearly equal and compress to little, so the hot partition isn't larger than others.
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "0.1")
    assert len(df.collect()) == 8000
    assert "SortMergeJoin(skew=true)" in final_plan(df)
