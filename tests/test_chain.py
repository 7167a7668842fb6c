from cadastra.operators.chains import case_history_chain


def brute(edges):
    nxt = {}
    for c, p in edges:
        if c is not None and p is not None:
            nxt[c] = min(nxt.get(c, p), p)
    out = {}
    for c in nxt:
        seen, cur, d = {c}, c, 0
        while cur in nxt:
            cur = nxt[cur]
            d += 1
            if cur in seen:
                out[c] = (None, None)
                break
            seen.add(cur)
        else:
            out[c] = (cur, d)
    return out


def test_chains_roots_and_cycles(spark):
    edges = [("c%d" % i, "c%d" % (i - 1)) for i in range(1, 300)]      # a long chain to c0
    edges += [("x1", "c5"), ("x1", "c9"), ("x1", "c9")]                 # smallest prior wins; repeats
    edges += [("y1", "y2"), ("y2", "y3"), ("y3", "y1"), ("y0", "y1")]   # a cycle and a tail into it
    edges += [("z1", "legacy"), ("z2", None), (None, "z1")]             # legacy root; null ends
    df = spark.createDataFrame([(f"L{i}", c, "q", p, "1", None) for i, (c, p) in enumerate(edges)],
                               "link_id string, case_id string, cadastre_id string, "
                               "prior_case_id string, prior_origin string, prior_right_id string")
    got = {r["case_id"]: (r["root_case_id"], r["depth"]) for r in case_history_chain(df).collect()}
    assert got == brute(edges)
    assert got["c299"] == ("c0", 299) and got["y0"] == (None, None) and got["z1"] == ("legacy", 1)


def test_chains_on_the_registry_links(spark, data_root):
    from cadastra.sources.registry import read_table

    links = read_table(spark, f"{data_root}/sf0.01", "case_links")
    edges = [(r.case_id, r.prior_case_id) for r in links.select("case_id", "prior_case_id").collect()]
    got = {r["case_id"]: (r["root_case_id"], r["depth"]) for r in case_history_chain(links).collect()}
    assert got == brute(edges)
