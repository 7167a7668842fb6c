"""Reference SQL (DuckDB dialect) that states jobs' results directly, without
the Spark plans' optimisations: plain joins, plain minimums, no pre-
aggregation.  Tests compare the jobs with it; the registry tables are
registered as views under their own names."""

from __future__ import annotations

from pathlib import Path

from cadastra.plans.oracle_text import (
    decimal_sql, digits_sql, holder_key_sql, integer_sql, lookup_key_sql, ms_sql,
    obligor_key_sql, owner_key_sql, right_code_sql, share_sql, timestamp_sql, trim_sql,
    valid_sql, years_sql,
)
from cadastra.plans.unit_oracles import UNIT_ORACLE_SQL
from cadastra.sources.registry import DECIMAL_COLUMNS, LAYOUTS, TIME_COLUMNS

PURCHASE_RISK_SQL = (Path(__file__).parent / "purchase_risk.sql").read_text()

SETTLED_MORTGAGES_SQL = f"""
SELECT m.mortgage_id, m.case_id, m.unit_id,
       {timestamp_sql('m.start_at')} AS start_at, {timestamp_sql('m.end_at')} AS end_at,
       {decimal_sql('m.amount')} AS amount, {timestamp_sql('c.completed_at')} AS completed_at
FROM mortgages m JOIN cases c ON m.case_id = c.case_id
WHERE {decimal_sql('m.amount')} > 0 AND {integer_sql('c.status')} = 1
  AND c.unit_id IS NOT NULL AND {timestamp_sql('c.completed_at')} IS NOT NULL
"""

_PAIRS = f"""
WITH settled AS (
  SELECT m.mortgage_id, m.case_id AS mortgage_case_id, m.unit_id,
         {timestamp_sql('c.completed_at')} AS t
  FROM mortgages m JOIN cases c ON m.case_id = c.case_id
  WHERE m.unit_id IS NOT NULL AND {decimal_sql('m.amount')} > 0 AND {integer_sql('c.status')} = 1
    AND c.unit_id IS NOT NULL AND {timestamp_sql('c.completed_at')} IS NOT NULL
    AND {timestamp_sql('m.start_at')} IS NOT NULL AND {timestamp_sql('m.end_at')} IS NOT NULL
),
purchases AS (
  SELECT case_id, unit_id, {timestamp_sql('completed_at')} AS t FROM cases
  WHERE {right_code_sql('right_type')} IN (4, 6, 8) AND unit_id IS NOT NULL
    AND {timestamp_sql('completed_at')} IS NOT NULL
),
pairs AS (
  SELECT p.case_id, p.unit_id, s.mortgage_id, s.mortgage_case_id,
         abs({ms_sql('p.t', 's.t')}) AS gap_ms
  FROM purchases p JOIN settled s ON p.unit_id = s.unit_id
)
"""

NEAREST_MORTGAGE_SQL = _PAIRS + """
SELECT case_id, unit_id, mortgage_id, mortgage_case_id, gap_ms FROM pairs
WHERE gap_ms = (SELECT min(q.gap_ms) FROM pairs q WHERE q.case_id = pairs.case_id)
"""

MIN_GAP_PER_CASE_SQL = _PAIRS + """
SELECT case_id, min(gap_ms) AS min_gap_ms FROM pairs GROUP BY case_id
"""

CASE_SEIZURE_FLAG_SQL = """
SELECT DISTINCT c.case_id,
       CAST(EXISTS (SELECT 1 FROM seizures s WHERE s.unit_id = c.unit_id) AS INTEGER) AS seized
FROM cases c WHERE c.unit_id IS NOT NULL
"""

CONFIRMED_SEIZURES_SQL = """
SELECT c.case_id, c.unit_id FROM cases c
WHERE EXISTS (SELECT 1 FROM seizures s WHERE s.case_id = c.case_id AND s.unit_id = c.unit_id)
"""

OWNERSHIP_CASES_SQL = f"""
SELECT case_id, {right_code_sql('right_type')} AS right_code, unit_id, status, completed_at
FROM cases WHERE {right_code_sql('right_type')} IN (4, 6, 8)
"""

_CONFIRMED = """
confirmed AS (
  SELECT DISTINCT c.case_id FROM cases c JOIN seizures s
    ON s.case_id = c.case_id AND s.unit_id = c.unit_id
)"""


def _owner_totals(key_sql: str) -> str:
    return f"""
owner_rows AS (
  SELECT {key_sql} AS person_key, p.share
  FROM parties p
  JOIN cases c ON c.case_id = p.case_id
  JOIN titles t ON t.case_id = p.case_id
  WHERE {valid_sql('p')} AND p.role = 'qlr' AND {right_code_sql('c.right_type')} IN (4, 6, 8)
    AND (p.id_type IS NULL OR p.id_type NOT IN ('6', '7'))
),
totals AS (
  SELECT person_key, sum({share_sql('share')}) AS share_total
  FROM owner_rows GROUP BY person_key HAVING sum({share_sql('share')}) > 0
)"""


OWNERSHIP_SHARE_TOTAL_SQL = "WITH " + _owner_totals(owner_key_sql("p")) + """
SELECT person_key, share_total FROM totals
"""


def _owner_score_sql(owner_key: str, obligor_key: str) -> str:
    ident = "split_part(person_key, '^', 2)"
    period = digits_sql(ident, 7, 6, 197001)
    return "WITH " + _owner_totals(owner_key) + "," + _CONFIRMED + f""",
scored AS (
  SELECT person_key, share_total, {period} AS period FROM totals
  WHERE length({trim_sql(ident)}) = 18
),
seized_keys AS (
  SELECT DISTINCT {obligor_key} AS person_key FROM parties p
  WHERE {valid_sql('p')} AND p.role = 'ywr' AND p.case_id IN (SELECT case_id FROM confirmed)
)
SELECT s.person_key,
       CASE WHEN s.period = 190001 THEN NULL
            ELSE sqrt(sqrt(sqrt(s.share_total * 100000.0 / (s.period - 190001)))) END AS score,
       CAST(k.person_key IS NOT NULL AS INTEGER) AS seized
FROM scored s LEFT JOIN seized_keys k ON k.person_key = s.person_key
WHERE s.period >= 190001
"""


OWNER_SCORE_SQL = _owner_score_sql(owner_key_sql("p"), obligor_key_sql("p"))
CONSISTENT_OWNER_SCORE_SQL = _owner_score_sql(lookup_key_sql("p"), lookup_key_sql("p"))

ACTIVE_MORTGAGE_COUNT_SQL = f"""
SELECT {obligor_key_sql('p')} AS person_key, count(*) AS mortgage_count
FROM parties p JOIN mortgages m ON m.case_id = p.case_id
WHERE {valid_sql('p')} AND p.role = 'ywr' AND {integer_sql('m.status')} = 1
GROUP BY 1
"""

OBLIGOR_EVER_SEIZED_SQL = "WITH " + _CONFIRMED + f"""
SELECT {obligor_key_sql('p')} AS person_key,
       CAST(max(CASE WHEN p.case_id IN (SELECT case_id FROM confirmed) THEN 1 ELSE 0 END) AS INTEGER) AS seized
FROM parties p WHERE {valid_sql('p')} AND p.role = 'ywr'
GROUP BY 1
"""

OWNER_SCORE_WITH_MORTGAGES_SQL = f"""
SELECT o.person_key, o.seized, o.score, a.mortgage_count
FROM ({OWNER_SCORE_SQL}) o JOIN ({ACTIVE_MORTGAGE_COUNT_SQL}) a ON a.person_key = o.person_key
"""

_YEAR_KEY = f"(replace(p.name, ',', '，') || '^' || p.id_no)"
OWNER_SCORE_BY_YEAR_SQL = "WITH " + _owner_totals(_YEAR_KEY) + "," + _CONFIRMED + f""",
scored AS (
  SELECT person_key, share_total, {digits_sql("split_part(person_key, '^', 2)", 7, 4, 1970)} AS yr
  FROM totals WHERE length({trim_sql("split_part(person_key, '^', 2)")}) = 18
),
scores AS (
  SELECT person_key,
         CASE WHEN yr = 1900 THEN NULL ELSE
           sqrt(sqrt(sqrt(sqrt(
             sqrt(sqrt(sqrt(
               sqrt(sqrt(sqrt(share_total * 1000.0 / (yr - 1900)))) * 10000.0
             ))) * 10000.0)))) END AS score
  FROM scored WHERE yr >= 1900
),
obligors AS (
  SELECT {obligor_key_sql('p')} AS person_key,
         CASE WHEN p.case_id IN (SELECT case_id FROM confirmed) THEN 1 ELSE 0 END AS flag
  FROM parties p WHERE {valid_sql('p')} AND p.role = 'ywr'
)
SELECT s.person_key, s.score, CAST(coalesce(o.flag, 0) AS INTEGER) AS seized
FROM scores s LEFT JOIN obligors o ON o.person_key = s.person_key
"""

OWNER_PORTFOLIO_SQL = "WITH " + _CONFIRMED + f""",
rows AS (
  SELECT {lookup_key_sql('p')} AS person_key, p.role, p.case_id FROM parties p
  WHERE {valid_sql('p')} AND p.role IN ('qlr', 'ywr')
),
tc AS (
  SELECT r.person_key, count(*) AS n FROM rows r JOIN titles t ON t.case_id = r.case_id
  WHERE r.role = 'qlr' AND {integer_sql('t.status')} = 1 GROUP BY 1
),
mc AS (
  SELECT r.person_key, count(*) AS n FROM rows r JOIN mortgages m ON m.case_id = r.case_id
  WHERE r.role = 'ywr' AND {integer_sql('m.status')} = 1 GROUP BY 1
),
sz AS (
  SELECT DISTINCT person_key FROM rows
  WHERE role = 'ywr' AND case_id IN (SELECT case_id FROM confirmed)
)
SELECT k.person_key, CAST(coalesce(tc.n, 0) AS BIGINT) AS title_count,
       CAST(coalesce(mc.n, 0) AS BIGINT) AS mortgage_count,
       CAST(sz.person_key IS NOT NULL AS INTEGER) AS seized
FROM (SELECT DISTINCT person_key FROM rows) k
LEFT JOIN tc ON tc.person_key = k.person_key
LEFT JOIN mc ON mc.person_key = k.person_key
LEFT JOIN sz ON sz.person_key = k.person_key
"""

_HOLDERS = f"""
holders AS (
  SELECT p.case_id, {holder_key_sql('p')} AS person_key FROM parties p
  WHERE p.role = 'qlr' AND p.name IS NOT NULL AND p.name <> '0'
    AND p.id_no IS NOT NULL AND p.id_no <> '0'
),
counts AS (
  SELECT h.person_key, count(*) AS title_count FROM holders h
  JOIN titles t ON t.case_id = h.case_id
  WHERE {integer_sql('t.status')} = 1 GROUP BY 1
)"""

ACTIVE_TITLE_COUNT_SQL = "WITH " + _HOLDERS + """
SELECT person_key, title_count FROM counts
"""

HOLDINGS_PER_CASE_SQL = "WITH " + _HOLDERS + """
SELECT h.case_id, c.title_count FROM holders h JOIN counts c ON c.person_key = h.person_key
"""

_BORROWER_BASE = f"""
owned AS (
  SELECT p.name, p.id_no, t.unit_id, p.co_ownership, p.party_nature, p.share,
         {decimal_sql('t.price')} AS price
  FROM parties p JOIN titles t ON t.case_id = p.case_id
  WHERE {valid_sql('p')} AND p.role = 'qlr' AND t.unit_id IS NOT NULL AND {decimal_sql('t.price')} > 0
),
borrowed AS (
  SELECT p.name, p.id_no, m.unit_id, {decimal_sql('m.amount')} AS amount,
         {timestamp_sql('m.start_at')} AS start_at, {timestamp_sql('m.end_at')} AS end_at
  FROM parties p JOIN mortgages m ON m.case_id = p.case_id
  WHERE {valid_sql('p')} AND p.role = 'ywr'
),
seized_people AS (
  SELECT DISTINCT p.name, p.id_no FROM parties p JOIN seizures s ON s.case_id = p.case_id
  WHERE {valid_sql('p')} AND p.role = 'ywr' AND s.unit_id IS NOT NULL
),
seized_units AS (
  SELECT DISTINCT m.unit_id FROM mortgages m JOIN seizures s ON s.unit_id = m.unit_id
),
pairs AS (
  SELECT o.*, b.amount, b.start_at, b.end_at,
         CAST(sp.name IS NOT NULL AS INTEGER) AS seized_person,
         CAST(su.unit_id IS NOT NULL AS INTEGER) AS seized_unit
  FROM owned o JOIN borrowed b ON b.name = o.name AND b.id_no = o.id_no AND b.unit_id = o.unit_id
  LEFT JOIN seized_people sp ON sp.name = o.name AND sp.id_no = o.id_no
  LEFT JOIN seized_units su ON su.unit_id = o.unit_id
  WHERE b.amount IS NOT NULL AND b.start_at IS NOT NULL AND b.end_at IS NOT NULL
)"""

_NATURE_WEIGHT = (f"CASE WHEN party_nature IS NULL THEN NULL WHEN party_nature = '0' THEN 1.0 "
                  f"WHEN party_nature = '1' THEN 0.5 ELSE {decimal_sql('co_ownership')} END")
_DOCUMENTED_WEIGHT = (f"CASE WHEN co_ownership IS NULL THEN NULL WHEN co_ownership = '0' THEN 1.0 "
                      f"WHEN co_ownership = '1' THEN 0.5 ELSE {decimal_sql('share')} END")


def _borrower_sql(label: str, wcol: str, weight: str) -> str:
    return "WITH " + _BORROWER_BASE + f""",
loans AS (
  SELECT DISTINCT name, id_no, co_ownership, {wcol}, price, amount, start_at, end_at,
         {label} AS seized
  FROM pairs
),
per_person AS (
  SELECT name, id_no, sum({weight}) AS weighted_properties, count(*) AS loan_count
  FROM loans GROUP BY name, id_no
)
SELECT DISTINCT l.seized,
       CASE WHEN l.amount = 0 THEN NULL ELSE l.price / l.amount END AS raw_price_to_loan,
       CASE WHEN {years_sql('l.start_at', 'l.end_at')} = 0 THEN NULL
            ELSE l.amount / {years_sql('l.start_at', 'l.end_at')} END AS annual_amount,
       pp.weighted_properties, pp.loan_count
FROM loans l JOIN per_person pp ON pp.name = l.name AND pp.id_no = l.id_no
"""


BORROWER_FEATURES_BY_PERSON_SQL = _borrower_sql("seized_person", "party_nature", _NATURE_WEIGHT)
BORROWER_FEATURES_BY_UNIT_SQL = _borrower_sql("seized_unit", "party_nature", _NATURE_WEIGHT)
DOCUMENTED_WEIGHT_FEATURES_SQL = _borrower_sql("seized_person", "share", _DOCUMENTED_WEIGHT)

_LOANS = "WITH " + _BORROWER_BASE + """,
loans AS (
  SELECT DISTINCT name, id_no, co_ownership, party_nature, price, amount, start_at, end_at,
         seized_person AS seized
  FROM pairs
)"""

LOAN_COUNT_SQL = _LOANS + """
SELECT name, id_no, count(*) AS loan_count FROM loans GROUP BY name, id_no
"""

WEIGHTED_PROPERTY_COUNT_SQL = _LOANS + f"""
SELECT name, id_no, sum({_NATURE_WEIGHT}) AS weighted_properties FROM loans GROUP BY name, id_no
"""

OWNER_LOAN_LINK_SQL = f"""
SELECT p.name, p.id_no, t.unit_id, t.case_id AS title_case_id, q.case_id AS mortgage_case_id,
       p.co_ownership, p.party_nature, t.price, m.amount, m.start_at, m.end_at
FROM parties p JOIN titles t ON t.case_id = p.case_id
JOIN parties q ON q.name = p.name AND q.id_no = p.id_no
JOIN mortgages m ON m.case_id = q.case_id AND m.unit_id = t.unit_id
WHERE {valid_sql('p')} AND p.role = 'qlr' AND t.unit_id IS NOT NULL AND {decimal_sql('t.price')} > 0
  AND {valid_sql('q')} AND q.role = 'ywr'
"""

BORROWER_SEIZURE_FLAG_SQL = f"""
SELECT p.name, p.id_no,
       CAST(max(CASE WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.case_id = p.case_id
                                  AND s.unit_id IS NOT NULL) THEN 1 ELSE 0 END) AS INTEGER) AS seized
FROM parties p WHERE {valid_sql('p')} AND p.role = 'ywr'
GROUP BY p.name, p.id_no
"""

COLLATERAL_SEIZURE_FLAG_SQL = """
SELECT DISTINCT m.unit_id,
       CAST(EXISTS (SELECT 1 FROM seizures s WHERE s.unit_id = m.unit_id) AS INTEGER) AS seized
FROM mortgages m WHERE m.unit_id IS NOT NULL
"""

PARTY_RIGHTS_SQL = f"""
SELECT p.party_id, p.case_id, p.name, p.id_no, m.mortgage_id AS right_id, m.unit_id
FROM parties p JOIN mortgages m ON m.case_id = p.case_id
WHERE {valid_sql('p')} AND p.role = 'ywr'
"""

OWNER_HOLDINGS_SQL = f"""
SELECT p.party_id, p.case_id, p.name, p.id_no, p.share, p.id_type, t.title_id, t.unit_id, t.price
FROM parties p JOIN cases c ON c.case_id = p.case_id JOIN titles t ON t.case_id = p.case_id
WHERE {valid_sql('p')} AND p.role = 'qlr' AND {right_code_sql('c.right_type')} IN (4, 6, 8)
"""

PURCHASE_PARTY_REPORT_SQL = f"""
SELECT r.*, {lookup_key_sql('p')} AS person_key, o.score AS owner_score, o.seized AS owner_seized
FROM ({PURCHASE_RISK_SQL}) r
JOIN parties p ON p.case_id = r.case_id AND {valid_sql('p')}
LEFT JOIN ({OWNER_SCORE_SQL}) o ON o.person_key = {lookup_key_sql('p')}
"""

PARSE_SHARES_SQL = f"SELECT party_id, {share_sql('share')} AS share_value FROM parties"

BIRTH_PERIODS_SQL = f"""
SELECT party_id, {digits_sql('id_no', 7, 6, 197001)} AS birth_period,
       {digits_sql('id_no', 7, 4, 1970)} AS birth_year FROM parties
"""

MORTGAGE_TERMS_SQL = f"""
SELECT mortgage_id, {years_sql(timestamp_sql('start_at'), timestamp_sql('end_at'))} AS term_years
FROM mortgages
"""

REGISTRY_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["cases", "parties", "titles", "mortgages", "seizures", "case_links"])

ACTIVE_RECORD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE {integer_sql('status')} = 1) AS active_rows, "
    f"count(*) AS all_rows FROM {t}" for t in ["cases", "titles", "mortgages"])

VALID_PARTIES_SQL = f"SELECT * FROM parties p WHERE {valid_sql('p')}"

NATURAL_PERSONS_SQL = "SELECT * FROM parties WHERE id_type IS NULL OR id_type NOT IN ('6', '7')"

FULL_LENGTH_IDS_SQL = f"SELECT * FROM parties WHERE length({trim_sql('id_no')}) = 18"

FIND_PERSON_SQL = "SELECT * FROM parties WHERE contains(id_no, '19790612')"

CLEAN_NAMES_SQL = f"""
SELECT party_id, replace(name, ',', '') AS name_no_commas, replace(name, ',', '，') AS name_fullwidth,
       {trim_sql("replace(name, ',', '，')")} AS name_lookup
FROM parties
"""

PERSON_KEYS_SQL = f"""
SELECT p.party_id, {owner_key_sql('p')} AS owner_key, {obligor_key_sql('p')} AS obligor_key,
       {lookup_key_sql('p')} AS lookup_key, {holder_key_sql('p')} AS holder_key,
       (p.name || p.id_no) AS plain_key, split_part({owner_key_sql('p')}, '^', 2) AS key_id
FROM parties p
"""

STRIP_DATE_TAGS_SQL = """
SELECT party_id, regexp_replace(name, '<[0-9]+.[0-9]+.[0-9]+>', '', 'gs') AS name_clean FROM parties
"""

NORMALIZE_RIGHT_TYPES_SQL = f"SELECT case_id, {right_code_sql('right_type')} AS right_code FROM cases"

PARSE_TIMESTAMPS_SQL = f"""
SELECT mortgage_id, {timestamp_sql('start_at')} AS start_at, {timestamp_sql('end_at')} AS end_at,
       {timestamp_sql('cancelled_at')} AS cancelled_at
FROM mortgages
"""

SHARE_NOTE_NUMBERS_SQL = r"""
SELECT party_id, NULLIF(regexp_extract(share_note, '-?[0-9]+(\.[0-9]+)?'), '') AS first_number,
       CAST(strpos(share_note, name) - 1 AS INTEGER) AS name_position
FROM parties WHERE share_note IS NOT NULL
"""

PRICE_BUCKETS_SQL = f"""
SELECT title_id, floor({decimal_sql('price')} / 10.0 + 0.5) * 10.0 AS price_bucket FROM titles
"""

OWNERSHIP_WEIGHTS_SQL = f"SELECT party_id, {_NATURE_WEIGHT} AS weight FROM parties"

SCRUB_LINE_BREAKS_SQL = "SELECT mortgage_id, replace(debtor, chr(13) || chr(10), ' ') AS debtor FROM mortgages"

DEDUPE_PARTIES_SQL = "SELECT DISTINCT * FROM parties"

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {first} AS row_id, {c} AS ref_value "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT case_id FROM cases WHERE case_id IS NOT NULL)"
    for t, c, first in [("parties", "case_id", "party_id"), ("titles", "case_id", "title_id"),
                        ("mortgages", "case_id", "mortgage_id"), ("seizures", "case_id", "seizure_id"),
                        ("case_links", "case_id", "link_id"), ("case_links", "prior_case_id", "link_id")])

def _typed_check(table: str, column: str) -> str | None:
    if column in TIME_COLUMNS.get(table, []):
        return timestamp_sql(column)
    if column in DECIMAL_COLUMNS.get(table, []):
        return decimal_sql(column)
    return None


def _quality_rows(table: str) -> str:
    parts = []
    for column in LAYOUTS[table]:
        parsed = _typed_check(table, column)
        bad = (f"count(*) FILTER (WHERE {column} IS NOT NULL AND {parsed} IS NULL)"
               if parsed else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS null_count, {bad} AS unparseable_count, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows "
            f"FROM {table}")
    return " UNION ALL ".join(parts)


REGISTRY_QUALITY_REPORT_SQL = " UNION ALL ".join(_quality_rows(t) for t in LAYOUTS)

QUARANTINE_BAD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {LAYOUTS[t][0]} AS row_id, '{c}' AS column_name, {c} AS raw_value "
    f"FROM {t} WHERE {c} IS NOT NULL AND {_typed_check(t, c)} IS NULL"
    for t in ["cases", "parties", "titles", "mortgages", "seizures"]
    for c in LAYOUTS[t] if _typed_check(t, c))

SORTED_MIN_GAPS_SQL = MIN_GAP_PER_CASE_SQL + " ORDER BY case_id"

PURCHASE_RISK_PREVIEW_SQL = f"""
SELECT * FROM ({PURCHASE_RISK_SQL}) r
ORDER BY case_id NULLS FIRST, mortgage_case_id NULLS FIRST, price_to_loan NULLS FIRST,
         seized NULLS FIRST, unit_id NULLS FIRST, annual_ratio NULLS FIRST
LIMIT 10
"""

_SCALED = ", ".join(
    f"CASE WHEN s.hi_{c} = s.lo_{c} THEN 0.5 ELSE (CAST(f.{c} AS DOUBLE) - s.lo_{c}) / (s.hi_{c} - s.lo_{c}) END AS {c}"
    for c in ["raw_price_to_loan", "annual_amount", "weighted_properties", "loan_count"])
_BOUNDS = ", ".join(
    f"min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}"
    for c in ["raw_price_to_loan", "annual_amount", "weighted_properties", "loan_count"])
SCALE_BORROWER_FEATURES_SQL = f"""
WITH f AS (
  SELECT * FROM ({BORROWER_FEATURES_BY_PERSON_SQL}) x
  WHERE raw_price_to_loan IS NOT NULL AND annual_amount IS NOT NULL
    AND weighted_properties IS NOT NULL AND loan_count IS NOT NULL
),
s AS (SELECT {_BOUNDS} FROM f)
SELECT f.seized, {_SCALED} FROM f, s
"""

CASE_HISTORY_CHAIN_SQL = """
WITH RECURSIVE nxt AS (
  SELECT case_id, min(prior_case_id) AS p FROM case_links
  WHERE case_id IS NOT NULL AND prior_case_id IS NOT NULL GROUP BY case_id
),
walk(start, cur, depth, seen, cyc) AS (
  SELECT case_id, p, 1, [case_id, p], case_id = p FROM nxt
  UNION ALL
  SELECT w.start, n.p, w.depth + 1, list_append(w.seen, n.p), list_contains(w.seen, n.p)
  FROM walk w JOIN nxt n ON n.case_id = w.cur
  WHERE NOT w.cyc
)
SELECT start AS case_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, depth) END AS root_case_id,
       CAST(CASE WHEN bool_or(cyc) THEN NULL ELSE max(depth) END AS INTEGER) AS depth
FROM walk GROUP BY start
"""

MIN_MAX_SCALE_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))
),
usual AS (SELECT len(e) AS n FROM v GROUP BY 1 ORDER BY count(*) DESC, len(e) DESC LIMIT 1),
kept AS (SELECT v.* FROM v JOIN usual ON len(v.e) = usual.n),
u AS (SELECT vec_id, unnest(e) AS x, generate_subscripts(e, 1) AS i FROM kept),
b AS (SELECT i, min(x) AS lo, max(x) AS hi FROM u GROUP BY i)
SELECT u.vec_id,
       list(CASE WHEN b.hi = b.lo THEN 0.5 ELSE (u.x - b.lo) / (b.hi - b.lo) END ORDER BY u.i) AS scaled
FROM u JOIN b USING (i) GROUP BY u.vec_id
"""

CSV_ROUND_TRIP_SQL = ("SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in LAYOUTS["parties"])
                      + " FROM parties")

RUN_STAMPED_EXPORT_SQL = """
SELECT DISTINCT NULLIF(title_id, '') AS title_id, NULLIF(unit_id, '') AS unit_id,
       NULLIF(price, '') AS price
FROM titles
"""

ORACLE_SQL: dict[str, str] = UNIT_ORACLE_SQL | {
    "csv_round_trip": CSV_ROUND_TRIP_SQL,
    "run_stamped_export": RUN_STAMPED_EXPORT_SQL,
    "min_max_scale_vectors": MIN_MAX_SCALE_VECTORS_SQL,
    "case_history_chain": CASE_HISTORY_CHAIN_SQL,
    "registry_quality_report": REGISTRY_QUALITY_REPORT_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "sorted_min_gaps": SORTED_MIN_GAPS_SQL,
    "purchase_risk_preview": PURCHASE_RISK_PREVIEW_SQL,
    "scale_borrower_features": SCALE_BORROWER_FEATURES_SQL,
    "valid_parties": VALID_PARTIES_SQL,
    "natural_persons": NATURAL_PERSONS_SQL,
    "full_length_ids": FULL_LENGTH_IDS_SQL,
    "find_person": FIND_PERSON_SQL,
    "clean_names": CLEAN_NAMES_SQL,
    "person_keys": PERSON_KEYS_SQL,
    "strip_date_tags": STRIP_DATE_TAGS_SQL,
    "normalize_right_types": NORMALIZE_RIGHT_TYPES_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "share_note_numbers": SHARE_NOTE_NUMBERS_SQL,
    "price_buckets": PRICE_BUCKETS_SQL,
    "ownership_weights": OWNERSHIP_WEIGHTS_SQL,
    "scrub_line_breaks": SCRUB_LINE_BREAKS_SQL,
    "dedupe_parties": DEDUPE_PARTIES_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "purchase_risk": PURCHASE_RISK_SQL,
    "settled_mortgages": SETTLED_MORTGAGES_SQL,
    "nearest_mortgage": NEAREST_MORTGAGE_SQL,
    "min_gap_per_case": MIN_GAP_PER_CASE_SQL,
    "case_seizure_flag": CASE_SEIZURE_FLAG_SQL,
    "confirmed_seizures": CONFIRMED_SEIZURES_SQL,
    "ownership_cases": OWNERSHIP_CASES_SQL,
    "ownership_share_total": OWNERSHIP_SHARE_TOTAL_SQL,
    "owner_score": OWNER_SCORE_SQL,
    "consistent_owner_score": CONSISTENT_OWNER_SCORE_SQL,
    "active_mortgage_count": ACTIVE_MORTGAGE_COUNT_SQL,
    "obligor_ever_seized": OBLIGOR_EVER_SEIZED_SQL,
    "owner_score_with_mortgages": OWNER_SCORE_WITH_MORTGAGES_SQL,
    "owner_score_by_year": OWNER_SCORE_BY_YEAR_SQL,
    "owner_portfolio": OWNER_PORTFOLIO_SQL,
    "active_title_count": ACTIVE_TITLE_COUNT_SQL,
    "holdings_per_case": HOLDINGS_PER_CASE_SQL,
    "borrower_features_by_person": BORROWER_FEATURES_BY_PERSON_SQL,
    "borrower_features_by_unit": BORROWER_FEATURES_BY_UNIT_SQL,
    "documented_weight_features": DOCUMENTED_WEIGHT_FEATURES_SQL,
    "loan_count": LOAN_COUNT_SQL,
    "weighted_property_count": WEIGHTED_PROPERTY_COUNT_SQL,
    "owner_loan_link": OWNER_LOAN_LINK_SQL,
    "borrower_seizure_flag": BORROWER_SEIZURE_FLAG_SQL,
    "collateral_seizure_flag": COLLATERAL_SEIZURE_FLAG_SQL,
    "party_rights": PARTY_RIGHTS_SQL,
    "owner_holdings": OWNER_HOLDINGS_SQL,
    "purchase_party_report": PURCHASE_PARTY_REPORT_SQL,
    "parse_shares": PARSE_SHARES_SQL,
    "birth_periods": BIRTH_PERIODS_SQL,
    "mortgage_terms": MORTGAGE_TERMS_SQL,
    "registry_row_counts": REGISTRY_ROW_COUNTS_SQL,
    "active_record_counts": ACTIVE_RECORD_COUNTS_SQL,
}
