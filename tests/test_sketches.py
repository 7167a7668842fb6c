import random


from cadastra.operators.sketches import approx_distinct_by, approx_quartiles


def test_distinct_people_per_role(spark):
    rng = random.Random(3)
    rows = [("qlr", f"n{rng.randint(0, 5000)}", f"i{rng.randint(0, 3)}") for _ in range(30000)]
    rows += [("QLR", "a", "1"), ("QLR", "a", "1"), ("QLR", "b", "1"), (None, "c", "1"), (None, "c", "2")]
    df = spark.createDataFrame(rows, "role string, name string, id_no string")
    got = {r["role"]: r["n"] for r in approx_distinct_by(df, "role", ["name", "id_no"], "n").collect()}
    exact = len({(n, i) for r, n, i in rows if r == "qlr"})
    assert abs(got["qlr"] - exact) <= 0.05 * exact
    assert got["QLR"] == 2 and got[None] == 2


def test_quartiles_are_values_near_their_rank(spark):
    values = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([(2016, v) for v in values] + [(2017, 5.0)], "year int, price double")
    got = {r["year"]: r for r in approx_quartiles(df, "year", "price").collect()}
    assert got[2017]["n"] == 1 and got[2017]["p50"] == 5.0
    r = got[2016]
    assert r["n"] == 1000 and r["p25"] <= r["p50"] <= r["p75"]
    for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert abs(values.index(r[col]) + 1 - 1000 * q) <= 0.01 * 1000 + 1
