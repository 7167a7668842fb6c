"""Column expressions for registry text: parsing, cleaning, keys and measures.

Each function maps Columns to a Column, so it runs inside whole-stage codegen
on the executors; none of them is a Python UDF.
"""

from cadastra.functions.parse import (
    birth_period, birth_year, is_active, java_trim, normalize_right_type,
    parse_decimal, parse_integer, parse_share, parse_timestamp,
)
from cadastra.functions.text import (
    first_number, name_fullwidth, name_lookup, name_no_commas, name_position,
    scrub_line_breaks, strip_date_tags,
)
from cadastra.functions.keys import (
    fullwidth_key, holder_key, id_fold, key_id, lookup_key, name_fold, obligor_key, owner_key, person_key, plain_key,
)
from cadastra.functions.measures import (
    documented_weight, millis_between, nested_root, ownership_weight, round_to_bucket,
    safe_divide, term_years, time_gap_ms, wall_clock_micros,
)

__all__ = [
    "birth_period", "birth_year", "is_active", "java_trim", "normalize_right_type",
    "parse_decimal", "parse_integer", "parse_share", "parse_timestamp",
    "first_number", "name_fullwidth", "name_lookup", "name_no_commas", "name_position",
    "scrub_line_breaks", "strip_date_tags",
    "fullwidth_key", "holder_key", "id_fold", "key_id", "lookup_key", "name_fold", "obligor_key", "owner_key", "person_key", "plain_key",
    "documented_weight", "millis_between", "nested_root", "wall_clock_micros", "ownership_weight", "round_to_bucket", "safe_divide",
    "term_years", "time_gap_ms",
]
