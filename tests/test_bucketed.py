import uuid

from cadastra.plans.owner_scores import owner_portfolio, owner_score
from cadastra.sources.bucketed import load_bucketed_registry, write_bucketed_registry
from cadastra.sources.registry import load_registry


def test_bucketed_copy_joins_without_shuffling_on_case_id(spark, data_root):
    source = load_registry(spark, f"{data_root}/odd")
    db = f"registry_{uuid.uuid4().hex[:8]}"
    write_bucketed_registry(source, db, buckets=8)
    r = load_bucketed_registry(spark, db)
    joined = r.parties.join(r.titles, "case_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(case_id" not in plan
    got = sorted(map(tuple, owner_score(r.parties, r.cases, r.titles, r.seizures).collect()), key=repr)
    want = sorted(map(tuple, owner_score(source.parties, source.cases, source.titles,
                                         source.seizures).collect()), key=repr)
    assert got == want
    assert owner_portfolio(r.parties, r.titles, r.mortgages, r.cases, r.seizures).count() == \
        owner_portfolio(source.parties, source.titles, source.mortgages, source.cases, source.seizures).count()
