"""Reference SQL (DuckDB dialect) for the jobs on units and people, see ``oracles``."""

from __future__ import annotations

from cadastra.plans.oracle_text import (
    decimal_sql, integer_sql, lookup_key_sql, ms_sql, right_code_sql, timestamp_sql, valid_sql,
)

SECURED = f"coalesce({decimal_sql('m.amount')}, {decimal_sql('m.max_claim')})"

_PURCHASES = f"""purchases AS (
  SELECT case_id, unit_id, {timestamp_sql('completed_at')} AS t FROM cases
  WHERE {right_code_sql('right_type')} IN (4, 6, 8) AND unit_id IS NOT NULL AND {timestamp_sql('completed_at')} IS NOT NULL
), seized AS (
  SELECT DISTINCT s.unit_id, {timestamp_sql('c.completed_at')} AS t FROM seizures s JOIN cases c ON s.case_id = c.case_id
  WHERE {timestamp_sql('c.completed_at')} IS NOT NULL
)"""

OWNERSHIP_PERIODS_SQL = f"""
WITH {_PURCHASES}, periods AS (
  SELECT p.*, (SELECT min(q.t) FROM purchases q WHERE q.unit_id = p.unit_id AND q.t > p.t) AS until FROM purchases p
)
SELECT DISTINCT o.unit_id, o.case_id, p.name, p.id_no, o.t AS owned_from, o.until AS owned_until,
       CAST(EXISTS (SELECT 1 FROM seized s WHERE s.unit_id = o.unit_id AND s.t >= o.t AND (o.until IS NULL OR s.t < o.until))
            AS INTEGER) AS seized
FROM periods o JOIN parties p ON p.case_id = o.case_id WHERE p.role = 'qlr' AND {valid_sql()}
"""

MORTGAGE_SEIZURE_VINTAGES_SQL = f"""
WITH {_PURCHASES}, loans AS (
  SELECT mortgage_id, unit_id, {timestamp_sql('start_at')} AS t FROM mortgages
  WHERE unit_id IS NOT NULL AND {timestamp_sql('start_at')} IS NOT NULL
), aged AS (
  SELECT year(l.t) AS start_year, CAST(floor(min({ms_sql('l.t', 's.t')}) / 31536000000.0) AS INTEGER) AS age
  FROM loans l LEFT JOIN seized s ON s.unit_id = l.unit_id AND s.t >= l.t GROUP BY l.mortgage_id, l.t
), years AS (
  SELECT start_year, loan_count, unnest(range(oldest + 1)) AS age_years
  FROM (SELECT start_year, count(*) AS loan_count, coalesce(max(age), 0) AS oldest FROM aged GROUP BY start_year)
)
SELECT CAST(y.start_year AS INTEGER) AS start_year, CAST(age_years AS INTEGER) AS age_years, loan_count,
       count(a.age) AS seized_count, count(a.age) / loan_count AS seized_share
FROM years y LEFT JOIN aged a ON a.start_year = y.start_year AND a.age <= y.age_years
GROUP BY y.start_year, age_years, loan_count
"""

UNIT_ENCUMBRANCES_SQL = f"""
WITH units AS (
  SELECT unit_id FROM titles UNION SELECT unit_id FROM mortgages UNION SELECT unit_id FROM seizures
), t AS (SELECT * FROM titles WHERE {integer_sql('status')} = 1
), o AS (
  SELECT DISTINCT t.unit_id, p.name, p.id_no FROM t JOIN parties p ON p.case_id = t.case_id WHERE p.role = 'qlr' AND {valid_sql()}
), m AS (SELECT unit_id, {SECURED} AS secured FROM mortgages m WHERE {integer_sql('status')} = 1
), s AS (SELECT DISTINCT unit_id, seizure_id FROM seizures WHERE {integer_sql('status')} = 1
), counted AS (
  SELECT unit_id, (SELECT count(*) FROM t WHERE t.unit_id = u.unit_id) AS title_count,
         (SELECT count(*) FROM o WHERE o.unit_id = u.unit_id) AS owner_count,
         (SELECT count(*) FROM m WHERE m.unit_id = u.unit_id) AS mortgage_count,
         (SELECT sum(secured) FROM m WHERE m.unit_id = u.unit_id) AS secured_amount,
         (SELECT count(*) FROM s WHERE s.unit_id = u.unit_id) AS seizure_count
  FROM units u WHERE unit_id IS NOT NULL
)
SELECT *, CAST(mortgage_count + seizure_count > 0 AS INTEGER) AS encumbered FROM counted
"""

CONNECTED_BORROWER_GROUPS_SQL = f"""
WITH RECURSIVE obligors AS (
  SELECT DISTINCT {lookup_key_sql()} AS person_key, case_id FROM parties p WHERE role = 'ywr' AND {valid_sql()}
), loans AS (SELECT mortgage_id, case_id, {SECURED} AS secured FROM mortgages m WHERE {integer_sql('status')} = 1
), borrowers AS (SELECT * FROM obligors WHERE case_id IN (SELECT case_id FROM loans)
), reached AS (
  SELECT person_key, person_key AS other FROM borrowers
  UNION
  SELECT r.person_key, b.person_key FROM reached r JOIN borrowers a ON a.person_key = r.other JOIN borrowers b ON b.case_id = a.case_id
), groups AS (SELECT person_key, min(other) AS group_id, count(*) AS group_persons FROM reached GROUP BY person_key
), debts AS (
  SELECT group_id, count(*) AS group_mortgages, sum(secured) AS group_amount
  FROM (SELECT DISTINCT g.group_id, l.* FROM groups g JOIN borrowers b USING (person_key) JOIN loans l USING (case_id)) GROUP BY group_id
)
SELECT person_key, group_id, group_persons, group_mortgages, group_amount,
       CAST(group_id IN (SELECT group_id FROM groups JOIN obligors USING (person_key)
                         WHERE case_id IN (SELECT case_id FROM seizures WHERE unit_id IS NOT NULL)) AS INTEGER) AS group_seized
FROM groups JOIN debts USING (group_id)
"""


def _fold_sql(x: str) -> str:
    narrow = "".join(chr(c) for c in range(0x21, 0x7F))
    wide = "".join(chr(c + 0xFEE0) for c in range(0x21, 0x7F))
    lower = "abcdefghijklmnopqrstuvwxyz"
    text = f"translate({x}, '{wide}', '{narrow.replace(chr(39), chr(39) * 2)}')"
    return f"translate(regexp_replace({text}, '[\\x00-\\x20　]', '', 'g'), '{lower}', '{lower.upper()}')"


PERSON_DIRECTORY_SQL = f"""
WITH folded AS (
  SELECT *, {_fold_sql("regexp_replace(name, '<[0-9]+.[0-9]+.[0-9]+>', '', 'gs')")} AS name_key, {_fold_sql('id_no')} AS id FROM parties
), keyed AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[0-9]{{15}}') THEN left(id, 6) || '19' || right(id, 9)
                 WHEN length(id) = 18 THEN left(id, 17) ELSE id END AS id_key FROM folded
)
SELECT name_key, id_key, count(DISTINCT (name, id_no)) AS spellings, count(DISTINCT party_id) AS party_count,
       count(DISTINCT case_id) AS case_count
FROM keyed WHERE name_key NOT IN ('', '0') AND id_key NOT IN ('', '0') GROUP BY name_key, id_key
"""

UNIT_ORACLE_SQL: dict[str, str] = {
    "ownership_periods": OWNERSHIP_PERIODS_SQL,
    "mortgage_seizure_vintages": MORTGAGE_SEIZURE_VINTAGES_SQL,
    "unit_encumbrances": UNIT_ENCUMBRANCES_SQL,
    "connected_borrower_groups": CONNECTED_BORROWER_GROUPS_SQL,
    "person_directory": PERSON_DIRECTORY_SQL,
}
