"""Queries for dealer links across all domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_keys, sort_array

from forecourt.functions import lists
from forecourt.functions.text import empty_to_null
from forecourt.operators.filters import Filters, apply_filters
from forecourt.operators.paging import paginate
from forecourt.sources.links import brand, is_active, link_setting, subscriptions
from forecourt.sources.tables import read_links


def dealer_config_pages(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Return each domain's active links and settings, paginated oldest first; unknown filters are rejected.

    The settings are the historical import status, the brand program, the subscribed products and
    the bookable service types. `filters` can reference these or any link column.
    """
    settings = {
        "historical_status": empty_to_null(link_setting("historical_pull.status")),
        "oem_partner": brand(),
        "products": sort_array(lists.null_to_empty_array(map_keys(subscriptions()))),
        "service_types": lists.sorted_distinct("op_codes.service_type"),
    }
    links = apply_filters(
        read_links(spark, source).where(is_active()).withColumns(settings),
        filters or {},
        strict=True,
    )
    return paginate(links, ["domain"], ["created_at", "link_id"], page_size).select(
        "link_id",
        "domain",
        "partner",
        "dealer_name",
        "page",
        col("total_records").alias("total_links"),
        "total_pages",
        *settings,
    )
