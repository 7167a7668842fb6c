"""Units and people over time, in cases that the tables hardly hold.  All people and units are invented."""

import datetime as dt
import random

from cadastra.plans import histories, people, units
from cadastra.sources.registry import text_schema

START = dt.datetime(2010, 1, 1)


def table(spark, name, rows):
    """A registry table from rows that give some of its columns."""
    schema = text_schema(name)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def sale(case, unit, at, right_type="4"):
    return {"case_id": case, "unit_id": unit, "right_type": right_type, "completed_at": str(at), "status": "1"}



def test_periods_of_a_unit_with_very_many_sales(spark):
    rng = random.Random(1)
    times = [START + dt.timedelta(minutes=rng.randint(0, 2_000_000)) for _ in range(3000)]
    sales = [sale(f"C{k}", "bulk", at) for k, at in enumerate(times)]
    seized = [START + dt.timedelta(minutes=rng.randint(-50_000, 2_100_000)) for _ in range(200)]
    sales += [sale(f"S{k}", "other", at, "21") for k, at in enumerate(seized)]
    holders = [{"party_id": f"P{k}", "case_id": f"C{k}", "name": "A", "id_no": f"7{k}", "role": "qlr"} for k in range(0, 3000, 2)]
    cases, parties = table(spark, "cases", sales), table(spark, "parties", holders * 2)
    seizures = table(spark, "seizures", [{"seizure_id": str(k), "case_id": f"S{k}", "unit_id": "bulk"} for k in range(200)])
    result = histories.ownership_periods(cases, parties, seizures)
    found = {r.case_id: (r.owned_from, r.owned_until, r.seized) for r in result.collect()}
    order = sorted(set(times))
    following = dict(zip(order, [*order[1:], None]))
    assert found == {f"C{k}": (times[k], following[times[k]], int(any(
        times[k] <= s and (following[times[k]] is None or s < following[times[k]]) for s in seized))) for k in range(0, 3000, 2)}
    assert result.count() == 1500


def test_vintages_without_seizures_and_at_the_very_start(spark):
    def loan(number, unit, start):
        return {"mortgage_id": number, "unit_id": unit, "start_at": start}

    mortgages = table(spark, "mortgages", [
        loan("M1", "U1", "2010-01-01 00:00:00"), loan("M2", "U2", "2010-06-01 00:00:00"), loan("M3", "U3", "2012-01-01 00:00:00"),
        loan("M4", None, "2012-01-01 00:00:00"), loan("M5", "U1", "2014-02-30 00:00:00"), loan("M6", "U1", "2010-01-02 00:00:00")])
    cases = table(spark, "cases", [sale("S1", "U1", "2010-01-01 00:00:00", "21"), sale("S2", "x", "2012-12-31 23:59:59", "21")])
    seizures = table(spark, "seizures", [{"seizure_id": k, "case_id": c, "unit_id": "U1"} for k, c in [("1", "S1"), ("2", "S2"), ("2", "S2")]])
    found = sorted(map(tuple, histories.mortgage_seizure_vintages(mortgages, cases, seizures).collect()))
    assert found == [(2010, 0, 3, 1, 1 / 3), (2010, 1, 3, 1, 1 / 3), (2010, 2, 3, 2, 2 / 3), (2012, 0, 1, 0, 0.0)]


def test_units_that_only_one_table_names(spark):
    found = {r.unit_id: tuple(r)[1:] for r in units.unit_encumbrances(
        table(spark, "titles", [{"title_id": "T1", "unit_id": "U1", "case_id": "C1", "status": "1"},
                                {"title_id": "T2", "unit_id": "U1", "case_id": "C1", "status": " 1"},
                                {"title_id": "T3", "unit_id": None, "case_id": "C1", "status": "1"}]),
        table(spark, "parties", [{"party_id": p, "case_id": "C1", "name": n, "id_no": "7", "role": "qlr"} for p, n in
                                 [("P1", "A"), ("P1", "A"), ("P2", "B"), ("P3", "0"), ("P4", "A")]]),
        table(spark, "mortgages", [{"mortgage_id": "M1", "unit_id": "U2", "status": "1", "amount": "n/a", "max_claim": "30"},
                                   {"mortgage_id": "M2", "unit_id": "U2", "status": "1", "amount": " 12.5", "max_claim": "99"},
                                   {"mortgage_id": "M3", "unit_id": "U2", "status": "2", "amount": "1000"},
                                   {"mortgage_id": "M4", "unit_id": "U4", "status": "1"}]),
        table(spark, "seizures", [{"seizure_id": "S1", "unit_id": "U3", "status": "2"}] * 2)).collect()}
    assert found == {"U1": (2, 2, 0, None, 0, 0), "U2": (0, 0, 2, 42.5, 0, 1), "U3": (0, 0, 0, None, 0, 0), "U4": (0, 0, 1, None, 0, 1)}


def test_spelling_variants_are_one_person(spark):
    rows = [("张 三", "110101800101123"), ("张三<2017.01.13>", "11010119800101123X"), ("张三", "１１０１０１１９８００１０１１２３x"),
            ("Ｌi ming", "a1\t"), ("LI MING", "A1"), ("０", "5"), ("B", " 0"), (None, "5"), ("<2017.01.13>", "5")]
    parties = table(spark, "parties", [{"party_id": str(k), "name": n, "id_no": i, "case_id": "C1" if k % 2 else None}
                                       for k, (n, i) in enumerate(rows)] * 2)
    assert sorted(map(tuple, people.person_directory(parties).collect())) == [
        ("LIMING", "A1", 2, 2, 1), ("张三", "11010119800101123", 3, 3, 1)]


def test_groups_by_long_chains_and_by_one_large_mortgage(spark):
    def party(number, case):
        return {"party_id": f"{number}-{case}", "case_id": case, "name": f"N{number:05d}", "id_no": "7", "role": "ywr"}

    # Persons 0 to 299 are tied pairwise in a chain, 1000 to 3999 by one mortgage, and 5000 borrows alone.
    parties = [party(k + side, f"C{k}") for k in range(299) for side in (0, 1)]
    parties += [party(k, "big") for k in range(1000, 4000)] + [party(5000, "own"), party(5000, "own"), party(6000, "ended")]
    loans = [{"mortgage_id": f"M{k}", "case_id": f"C{k}", "status": "1", "amount": "2"} for k in range(299)]
    loans += [{"mortgage_id": "B1", "case_id": "big", "status": "1", "amount": "5"}, {"mortgage_id": "B2", "case_id": "big", "status": "1"},
              {"mortgage_id": "O", "case_id": "own", "status": "1", "amount": "?"}, {"mortgage_id": "E", "case_id": "ended", "status": "2"}]
    seizures = [{"seizure_id": "S", "case_id": "C150", "unit_id": "U"}, {"seizure_id": "S2", "case_id": "big", "unit_id": None}]
    result = people.connected_borrower_groups(*(table(spark, n, r) for n, r in [
        ("parties", parties), ("mortgages", loans), ("seizures", seizures)]))
    found = {r.person_key: tuple(r)[1:] for r in result.collect()}
    chain, large = ("N00000^7", 300, 299, 598.0, 1), ("N01000^7", 3000, 2, 5.0, 0)
    assert found == {f"N{k:05d}^7": chain for k in range(300)} | {f"N{k:05d}^7": large for k in range(1000, 4000)} | {
        "N05000^7": ("N05000^7", 1, 1, None, 0)}
