"""Plan shape: jobs stay in the JVM (no Python UDFs), never build Cartesian
products, prune columns at the scan and push filters into it."""

import pytest

from cadastra.plans import jobs, owner_scores
from cadastra.sources.registry import load_registry

HEAVY = ["purchase_risk", "nearest_mortgage", "owner_score", "owner_score_by_year",
         "owner_portfolio", "holdings_per_case", "borrower_features_by_person",
         "borrower_features_by_unit", "stratified_case_sample", "purchase_party_report",
         "registry_quality_report", "min_max_scale_embeddings", "scale_borrower_features"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_no_udfs_or_cartesian_products(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.mortgage_terms(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "ReadSchema: struct<mortgage_id:string,start_at:string,end_at:string>" in plan


def test_filters_reach_the_scan(spark, data_root):
    r = load_registry(spark, f"{data_root}/sf0.001")
    plan = plan_text(owner_scores.owner_score(r.parties, r.cases, r.titles, r.seizures))
    scans = [line for line in plan.split("\n") if "ReadSchema: struct<case_id:string,name:string" in line]
    assert scans
    for fragment in ["IsNotNull(name)", "Not(EqualTo(name,0))", "Not(EqualTo(id_no,0))"]:
        assert all(fragment in line for line in scans), fragment


def test_no_window_over_a_whole_table(spark, data_root):
    for name in ["purchase_risk", "stratified_case_sample", "holdings_per_case"]:
        plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "SinglePartition" not in plan, name
