"""The text parsers against plain Python versions of the same rules, on
random strings built from the characters registry text actually holds."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from cadastra import functions as C

ALPHABET = list("0123456789") * 4 + list(".%﹪ \t\r\n-+,e/x:") + ["１", "．"]
TRIM = "".join(chr(c) for c in range(0x21))


def py_decimal(s):
    if s is None:
        return None
    t = s.strip(TRIM)
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def py_integer(s):
    if s is None:
        return None
    t = s.strip(TRIM)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_share(s):
    if s is None:
        return 1.0
    t = s.replace("﹪", "%").strip(TRIM)
    if t.endswith("%"):
        v = py_decimal(t[:-1])
        return None if v is None else v / 100.0
    return py_decimal(t)


def py_time(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", s):
        return None
    try:
        base = dt.datetime.strptime(s[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = s[20:] if len(s) > 19 else ""
    return base + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else base


def random_text(rng):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def random_time(rng):
    y, m, d = rng.randint(1999, 2020), rng.randint(0, 13), rng.randint(0, 32)
    h, mi, se = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
    s = f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}"
    return s + rng.choice(["", ".0", ".5", ".123456", " ", "x"])


def test_parsers_match_python(spark):
    rng = random.Random(2024)
    texts = [random_text(rng) for _ in range(600)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", C.parse_decimal("s").alias("d"), C.parse_integer("s").alias("i"),
                    C.parse_share("s").alias("sh")).collect()
    for r in got:
        assert r["d"] == py_decimal(r["s"]), r["s"]
        assert r["i"] == py_integer(r["s"]), r["s"]
        want = py_share(r["s"])
        assert (r["sh"] is None and want is None) or abs(r["sh"] - want) <= 1e-12 * max(1.0, abs(want)), r["s"]


def test_time_parser_matches_python(spark):
    rng = random.Random(7)
    texts = [random_time(rng) for _ in range(600)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", C.parse_timestamp("s").alias("t")).collect():
        assert r["t"] == py_time(r["s"]), r["s"]
