"""Dealer links, which map a feed's dealer code to a dealer, a partner and their settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, map_filter, transform_values

from forecourt.functions.base import is_true, alias_columns
from forecourt.functions.json_text import parse_json
from forecourt.functions.text import first_non_empty, empty_to_null
from forecourt.functions.times import valid_zone
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import lookup_join


def is_active() -> Column:
    return is_true(expr("is_active OR active_sales OR active_chat"))


def filter_links_by_domain(links_df: DataFrame, domain: str) -> DataFrame:
    return links_df.where(col("domain") == domain)


def get_active_links(links_df: DataFrame, domain: str) -> DataFrame:
    return filter_links_by_domain(links_df, domain).where(is_active())


def get_primary_links(links_df: DataFrame, domain: str) -> DataFrame:
    """Return the active link with the lowest ID for each dealer code."""
    return first_per_key(
        get_active_links(links_df, domain), ["dealer_code"], ["link_id"]
    )


def with_link(
    df: DataFrame,
    links_df: DataFrame,
    domain: str,
    how: str = "left",
    **link_cols: Column | str,
) -> DataFrame:
    """Join each row to its dealer's primary link, adding `link_id` and the given link columns."""
    lookup_df = get_primary_links(links_df, domain).select(
        "dealer_code", "link_id", *alias_columns(link_cols)
    )
    return lookup_join(df, lookup_df, ["dealer_code"], how)


def join_dms_links(df: DataFrame, links_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to all its active DMS links. Rows fan out because sister stores share a dealer code."""
    return lookup_join(
        df,
        get_active_links(links_df, "dms").select("dealer_code", "link_id"),
        ["dealer_code"],
        how,
    )


def link_setting(path: str, data_type: str = "string") -> Column:
    """Extract a value from a link's JSON metadata by dotted path; null if it is missing or unparseable."""
    field_names = path.split(".")
    value = parse_json(
        "metadata",
        "".join(f"struct<{name}:" for name in field_names)
        + data_type
        + ">" * len(field_names),
    )
    for name in field_names:
        value = value[name]
    return value


def brand() -> Column:
    """Return the OEM whose lead program receives a CRM link's leads, if any."""
    return empty_to_null(link_setting("oem_partner.name"))


def subscriptions() -> Column:
    """Return an inventory link's active syndications as a map of product to the dealer's ID in that product."""
    syndications = link_setting(
        "syndications", "map<string,struct<active:boolean,dealer_id:string>>"
    )
    return transform_values(
        map_filter(syndications, lambda _, entry: entry["active"]),
        lambda _, entry: entry["dealer_id"],
    )


def time_zone_or_utc() -> Column:
    """Return a link's time zone: UTC if unset, or null if invalid."""
    return valid_zone(first_non_empty("time_zone", lit("UTC")))
