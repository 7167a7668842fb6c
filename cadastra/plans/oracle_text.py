"""DuckDB spellings of the registry's parsing rules, used to compose the
reference SQL that states job results directly."""

from __future__ import annotations


def trim_sql(x: str) -> str:
    """Trim characters up to U+0020 from both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def decimal_sql(x: str) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def integer_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def timestamp_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
            f"THEN TRY_CAST({x} AS TIMESTAMP) END)")


def right_code_sql(x: str) -> str:
    return integer_sql(f"replace({x}, '4,6,8', '4')")


def share_sql(x: str) -> str:
    t = trim_sql(f"replace({x}, '﹪', '%')")
    pct = decimal_sql(f"regexp_replace({t}, '%$', '')")
    return (f"(CASE WHEN {x} IS NULL THEN 1.0 WHEN ends_with({t}, '%') THEN {pct} / 100.0 "
            f"ELSE {decimal_sql(t)} END)")


def valid_sql(p: str = "p") -> str:
    return (f"{p}.name IS NOT NULL AND {p}.name <> '0' AND {p}.id_no IS NOT NULL "
            f"AND {p}.id_no <> '0' AND {p}.case_id IS NOT NULL")


def digits_sql(x: str, start: int, length: int, fallback: int) -> str:
    part = f"substr({x}, {start}, {length})"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN regexp_full_match({part}, '[0-9]{{{length}}}') "
            f"AND CAST({part} AS INTEGER) > 0 THEN CAST({part} AS INTEGER) ELSE {fallback} END)")


def owner_key_sql(p: str = "p") -> str:
    return f"(replace({p}.name, ',', '') || '^' || {p}.id_no)"


def obligor_key_sql(p: str = "p") -> str:
    return f"(replace({p}.name, ',', '，') || '^' || {trim_sql(p + '.id_no')})"


def lookup_key_sql(p: str = "p") -> str:
    return f"({trim_sql(f'replace({p}.name, {chr(39)},{chr(39)}, {chr(39)}，{chr(39)})')} || '^' || {trim_sql(p + '.id_no')})"


def holder_key_sql(p: str = "p") -> str:
    return f"({p}.id_no || '^' || regexp_replace({p}.name, '<[0-9]+.[0-9]+.[0-9]+>', '', 'gs'))"


def ms_sql(a: str, b: str) -> str:
    """Milliseconds from a to b."""
    return f"(epoch_ms({b}) - epoch_ms({a}))"


def years_sql(start: str, end: str) -> str:
    return f"CAST(floor({ms_sql(start, end)} / 31536000000.0 + 0.5) AS BIGINT)"
