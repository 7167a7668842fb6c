"""Per-row cleaning jobs: each applies the registry's parsing and cleaning
expressions to a whole table, one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import (
    birth_period, birth_year, first_number, key_id, name_fullwidth, name_lookup,
    name_no_commas, name_position, normalize_right_type, ownership_weight, parse_decimal,
    parse_share, parse_timestamp, person_key, round_to_bucket, scrub_line_breaks,
    strip_date_tags, term_years,
)


def clean_names(parties: DataFrame) -> DataFrame:
    return parties.select("party_id", name_no_commas("name").alias("name_no_commas"),
                          name_fullwidth("name").alias("name_fullwidth"),
                          name_lookup("name").alias("name_lookup"))


def person_keys(parties: DataFrame) -> DataFrame:
    owner = person_key("owner")
    return parties.select(
        "party_id", owner.alias("owner_key"),
        person_key("obligor").alias("obligor_key"),
        person_key("lookup").alias("lookup_key"),
        person_key("holder").alias("holder_key"),
        person_key("plain").alias("plain_key"),
        key_id(owner).alias("key_id"))


def strip_name_tags(parties: DataFrame) -> DataFrame:
    return parties.select("party_id", strip_date_tags("name").alias("name_clean"))


def normalize_right_types(cases: DataFrame) -> DataFrame:
    return cases.select("case_id", normalize_right_type("right_type").alias("right_code"))


def parse_shares(parties: DataFrame) -> DataFrame:
    return parties.select("party_id", parse_share("share").alias("share_value"))


def birth_periods(parties: DataFrame) -> DataFrame:
    return parties.select("party_id", birth_period("id_no").alias("birth_period"),
                          birth_year("id_no").alias("birth_year"))


def mortgage_terms(mortgages: DataFrame) -> DataFrame:
    return mortgages.select("mortgage_id", term_years(parse_timestamp("start_at"),
                                                      parse_timestamp("end_at")).alias("term_years"))


def parse_mortgage_times(mortgages: DataFrame) -> DataFrame:
    return mortgages.select("mortgage_id", parse_timestamp("start_at").alias("start_at"),
                            parse_timestamp("end_at").alias("end_at"),
                            parse_timestamp("cancelled_at").alias("cancelled_at"))


def share_note_numbers(parties: DataFrame) -> DataFrame:
    return parties.filter(F.col("share_note").isNotNull()).select(
        "party_id", first_number("share_note").alias("first_number"),
        name_position("share_note", "name").cast("int").alias("name_position"))


def price_buckets(titles: DataFrame, width: float = 10.0) -> DataFrame:
    return titles.select("title_id", round_to_bucket(parse_decimal("price"), width).alias("price_bucket"))


def ownership_weights(parties: DataFrame) -> DataFrame:
    return parties.select("party_id", ownership_weight("party_nature", "co_ownership").alias("weight"))


def scrub_debtors(mortgages: DataFrame) -> DataFrame:
    return mortgages.select("mortgage_id", scrub_line_breaks("debtor").alias("debtor"))
