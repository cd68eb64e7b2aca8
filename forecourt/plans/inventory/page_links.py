"""Vehicle photo and detail page links, which the dealer's web provider sends separately from the stock feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    struct,
)

from forecourt.functions.base import make_struct
from forecourt.functions.delimited import COMMA
from forecourt.functions.text import is_non_empty, empty_to_null
from forecourt.operators.dedupe import last_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.rules import (
    filter_accepted,
    all_matching_rules,
    first_matching_rule,
)
from forecourt.plans.inventory.catalog import STOCK_LIST_KEY
from forecourt.plans.inventory.listings import read_events
from forecourt.plans.inventory.snapshots import INVENTORY, inventory_snapshot_load
from forecourt.sources.documents import (
    LINEAGE_COLUMNS,
    parse_delimited_rows,
    split_lines,
)
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LINE_ORDER, LandingRange
from forecourt.sources.tables import read_feed, read_links, read_table
from forecourt.storage.layouts import CSV_WITH_HEADER, FolderOutput
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

STANDARD_HEADERS = {
    "vin": "VIN",
    "stock_no": "STOCK",
    "photo": "SRP IMAGE URL",
    "page": "VDP URL",
}
# Header names vary across other providers; each header maps to the first field whose pattern it contains.
HEADER_PATTERNS = {
    "vin": "vin",
    "stock_no": "stock",
    "page": "vdp.*url",
    "photo": "srp.*image.*url",
}

MERGED_STOCK = FolderOutput(
    "merged_stock_lists",
    ["dealer_code"],
    "csv",
    CSV_WITH_HEADER,
    order=["landed_at", "feed_at", "row_id"],
)


def classify_header(header: Column) -> Column:
    """Return the first field in `HEADER_PATTERNS` whose pattern matches the header, or null."""
    return first_matching_rule(
        **{
            field: header.rlike(f"(?is){pattern}")
            for field, pattern in HEADER_PATTERNS.items()
        }
    )


def normalize_link_lines(rows: DataFrame) -> DataFrame:
    """Return each valid line's join keys (null if empty) and a `link` struct that sorts in arrival order."""
    link = struct(*LINE_ORDER, "photo", "page").alias("link")
    return filter_accepted(rows).select(
        "dealer_code",
        empty_to_null("vin").alias("vin"),
        empty_to_null("stock_no").alias("stock_no"),
        link,
    )


def parse_standard_link_lines(files: DataFrame) -> DataFrame:
    """Parse files whose headers exactly match `STANDARD_HEADERS` into normalized link lines."""
    return normalize_link_lines(
        parse_delimited_rows(
            files, COMMA, STANDARD_HEADERS, header_name=lambda header: header
        )
    )


def with_link_matches(
    vehicles: DataFrame, lines: DataFrame, output_col: str, *join_keys: str
) -> DataFrame:
    """Add a struct with the `first` and `last` line matching the vehicle's join keys, and the match count in `lines`.

    Lines are first aggregated to one row per key, so matching on 'VIN or stock number' can use equi-joins.
    """
    summary = make_struct(
        first=F.min("link"), last=F.max("link"), lines=count("*")
    ).alias(output_col)
    return lookup_join(
        vehicles,
        lines.groupBy("dealer_code", *join_keys).agg(summary),
        ["dealer_code", *join_keys],
    )


def merge_links(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Enrich stock-list rows with links matched by VIN, falling back to stock number."""
    matched = with_link_matches(
        with_link_matches(rows, lines, "by_vin", "vin"), lines, "by_stock", "stock_no"
    )
    link = coalesce("by_vin.last", "by_stock.last")
    matched_on = first_matching_rule(
        vin=col("by_vin").isNotNull(), stock=col("by_stock").isNotNull()
    )
    return matched.select(
        *rows.columns,
        matched_on.otherwise("none").alias("matched_on"),
        link["file_id"].alias("link_file_id"),
        empty_to_null(coalesce(link["photo"], "photo_urls")).alias("photo_url"),
        empty_to_null(link["page"]).alias("page_url"),
    )


def update_links(vehicles: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the vehicles matched by VIN or stock number, with the links from the latest matching line."""
    matched = with_link_matches(
        with_link_matches(vehicles, lines, "by_vin", "vin"),
        lines,
        "by_stock",
        "stock_no",
    )
    matched = matched.withColumn(
        "link", greatest("by_vin.last", "by_stock.last")
    ).where("link IS NOT NULL")
    link_columns = {
        "page_url": empty_to_null("link.page"),
        "photo_url": empty_to_null("link.photo"),
        "link_file_id": col("link.file_id"),
        "matches": expr(
            "nvl(by_vin.lines, 0) + nvl(by_stock.lines, 0) - nvl(by_both.lines, 0)"
        ),
    }
    with_overlap = with_link_matches(matched, lines, "by_both", "vin", "stock_no")
    return with_overlap.withColumns(link_columns).drop(
        "by_vin", "by_stock", "by_both", "link"
    )


def find_invalid_link_files(files: DataFrame) -> DataFrame:
    """Validate link file headers and return one row per file and `problem`."""

    def missing_all(*fields: str) -> Column:
        return ~arrays_overlap(array_compact("header"), lit(list(fields)))

    problems = all_matching_rules(
        no_key_column=missing_all("vin", "stock_no"),
        no_link_column=missing_all("page", "photo"),
    )
    header_lines = files.withColumn("body", regexp_extract("body", r"[^\r\n]+", 0))
    return split_lines(header_lines, COMMA, classify_header).select(
        *LINEAGE_COLUMNS, explode(problems).alias("problem")
    )


def ingest_new_link_lines(run: Run, files: DataFrame) -> DataFrame:
    """Parse unprocessed files into normalized lines with at least one link, and report invalid files."""
    files = run.unseen(files, "file_id")
    run.report("unusable_files", find_invalid_link_files(files))
    rows = parse_delimited_rows(
        files, COMMA, {field: field for field in HEADER_PATTERNS}, classify_header
    )
    return normalize_link_lines(
        rows.where(is_non_empty("page") | is_non_empty("photo"))
    )


def inventory_page_link_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Add the latest known links to new stock lists, and write the enriched lists partitioned by dealer.

    Each row is matched to the latest line of the `page_links` feed by VIN, falling back to stock
    number. Writes `merged_stock_lists` and returns the match result for each new row.
    """
    files = read_feed(spark, source, "page_links")
    with Warehouse(spark, target).run("inventory_page_link_merge") as run:
        rows = run.unseen_rows(
            read_table(spark, source, "inventory_rows", landed),
            STOCK_LIST_KEY,
            "row_id",
            whole=False,
        )
        lines = run.stage(parse_standard_link_lines(files))
        merged = materialize(merge_links(rows, lines))
        run.publish(
            MERGED_STOCK, merged.drop("photo_urls", "matched_on", "link_file_id")
        )
    return merged.select(
        "row_id", "matched_on", "link_file_id", "photo_url", "page_url"
    )


def inventory_page_link_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Load new inventory snapshots, then update the photo and page URLs of the vehicles in new link files.

    Headers are matched against `HEADER_PATTERNS`, and files missing a key or a link column are reported.
    Lines match by VIN or stock number, and the latest match takes precedence. Returns the updated
    vehicles.
    """
    warehouse = Warehouse(spark, target)
    inventory_snapshot_load(spark, source, warehouse.root, landed)
    with warehouse.run("inventory_page_link_update") as run:
        lines = run.stage(
            ingest_new_link_lines(run, read_feed(spark, source, "page_links", landed))
        )
        updated = materialize(update_links(run.read(INVENTORY), lines))
        run.upsert(INVENTORY, updated)
    return updated.select("row_id", "page_url", "photo_url", "link_file_id", "matches")


def listing_page_link_lookup(
    spark: SparkSession, source: str, landed: LandingRange = ALL_TIME
) -> DataFrame:
    """Join each marketplace event to the first VIN or stock number match in its dealer's latest link file.

    Events do not include links. Returns one row per accepted event, with null links where no line
    matches.
    """
    events = filter_accepted(
        read_events(
            read_feed(spark, source, "listing_event", landed), read_links(spark, source)
        )
    )
    latest_files = last_per_key(
        read_feed(spark, source, "page_links").where(is_non_empty("body")),
        ["dealer_code"],
        FILE_ORDER,
    )
    lines = materialize(parse_standard_link_lines(latest_files))
    link = least("by_vin.first", "by_stock.first")
    return with_link_matches(
        with_link_matches(events, lines, "by_vin", "vin"), lines, "by_stock", "stock_no"
    ).select(
        "file_id",
        "dealer_code",
        "vin",
        link["file_id"].alias("link_file_id"),
        empty_to_null(link["photo"]).alias("photo_url"),
        empty_to_null(link["page"]).alias("page_url"),
    )
