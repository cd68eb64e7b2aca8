"""Parse and normalize tabular, JSON and XML stock feeds."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    map_keys,
    regexp_extract,
    size,
    split,
    timestamp_seconds,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.numbers import to_int
from forecourt.functions.paths import path_name
from forecourt.functions.text import (
    null_to_empty,
    empty_to_null,
    matches_keyword,
    strip,
)
from forecourt.functions.xml_text import parse_children, parse_xml
from forecourt.operators.mapping import FieldMapping, apply_mapping
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.inventory.catalog import (
    INVENTORY_ZONE,
    STOCK_LIST_KEY,
    first_photo,
    list_price,
    new_or_used,
)
from forecourt.sources.documents import (
    RECORD_METADATA_COLUMNS,
    documents,
    parse_json_documents,
    explode_records,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_feed, table_path
from forecourt.storage.layouts import CSV_WITH_HEADER, FolderOutput
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

# Standard stock-list fields. A partner's mapping gives the source column for any field it names differently.
STOCK_FIELDS = (
    "row_id",
    "landed_at",
    "dealer_code",
    "feed_at",
    "vin",
    "stock_no",
    "stock_condition",
    "model_year",
    "make",
    "model",
    "odometer",
    "advertised_price",
    "drive_away_price",
    "colour",
    "certified",
    "photo_urls",
    "spec_codes",
    "comments",
)

_STOCK_FILE_NAME_PATTERN = r"(?s)\A(.*)_([0-9]{1,10})\.json\z"
_STOCK_JSON_SCHEMA = """struct<Inventory:struct<listOfVehicles:array<struct<
    VehicleInfo:struct<VIN:string, StockNumber:string, Make:string, Year:int, IsNew:boolean, IsCertified:boolean>,
    Pricing:struct<List:double>,
    ListOfPhotos:array<struct<PhotoUrl:string>>,
    ListOfOptions:array<struct<Header:string, Description:string>>>>>>"""


class XmlField(NamedTuple):
    """An item's child element: text, a list of `entry` elements, or a list of entries with nested `members`."""

    tag: str
    entry: str | None = None
    members: Sequence[str] = ()


class XmlProvider(NamedTuple):
    item_tag: str
    columns: Mapping[str, XmlField]


STANDARD_PROVIDER = XmlProvider(
    "item",
    {
        "vin": XmlField("vin"),
        "stock_no": XmlField("stocknumber"),
        "price": XmlField("price"),
        "description": XmlField("description"),
        "images": XmlField("images", "imageurl"),
        "specifications": XmlField(
            "specifications", "specification", ("name", "value")
        ),
    },
)
_ITEM_ORDER = ("landed_at", "file_id", "position")
FLAT_STOCK = FolderOutput(
    "flat_stock",
    ["dealer_code"],
    "csv",
    CSV_WITH_HEADER,
    order=_ITEM_ORDER,
    omit=_ITEM_ORDER,
)


def stock_row_columns() -> dict[str, Column]:
    """Return the column expressions that map a stock-list row's vehicle fields to the unified schema."""
    options = split("spec_codes", r"\|")
    return {
        **{
            name: empty_to_null(strip(name))
            for name in ("vin", "stock_no", "make", "model", "colour", "comments")
        },
        "new_or_used": null_to_empty(new_or_used()),
        "model_year": to_int("model_year"),
        "mileage": to_int("odometer"),
        "list_price": list_price(),
        "certified": matches_keyword("certified", "true"),
        "photo_url": empty_to_null(strip(first_photo())),
        # Skip the first element, which is the vehicle's specification code.
        "options": when(size(options) > 1, F.slice(options, 2, size(options))),
    }


def format_stock_rows(rows: DataFrame, region: str) -> DataFrame:
    """Convert stock-list rows to unified zone records."""
    metadata_columns = {
        "received_at": "feed_at",
        "on_lot": lit(True),
        "region": lit(region),
        "reason": expr("string(NULL)"),
    }
    return rows.select(
        "row_id",
        "landed_at",
        "dealer_code",
        *alias_columns(stock_row_columns() | metadata_columns),
    )


def parse_stock_json(files: DataFrame) -> DataFrame:
    """Parse each JSON file into a row with a `vehicles` array, taking the dealer and timestamp from the file name."""
    dealer_code, epoch_seconds = (
        regexp_extract(path_name(), _STOCK_FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    columns = {
        "dealer_code": when(epoch_seconds == "", col("dealer_code")).otherwise(
            dealer_code
        ),
        "received_at": timestamp_seconds(empty_to_null(epoch_seconds).cast("bigint")),
        "vehicles": col("document.Inventory.listOfVehicles"),
    }
    return (
        validate_rows(
            parse_json_documents(files, _STOCK_JSON_SCHEMA),
            misnamed_file=epoch_seconds == "",
        )
        .withColumns(columns)
        .drop("document")
    )


def format_stock_json(files: DataFrame) -> DataFrame:
    """Parse JSON stock files into one row per vehicle."""
    return explode_json_vehicles(parse_stock_json(files))


def explode_json_vehicles(feeds: DataFrame) -> DataFrame:
    vehicle = col("record.VehicleInfo")

    def extract_options(priority: bool) -> Column:
        matching = F.filter(
            "record.ListOfOptions",
            lambda option: option["Header"].eqNullSafe("Priority") == priority,
        )
        return array_compact(lists.null_to_empty_array(matching["Description"]))

    columns = {
        "vin": vehicle["VIN"],
        "stock_no": vehicle["StockNumber"],
        "make": vehicle["Make"],
        "model_year": vehicle["Year"],
        "certified": vehicle["IsCertified"],
        "list_price": "record.Pricing.List",
        "new_or_used": when(vehicle["IsNew"], "N").otherwise("U"),
        "photo_url": lists.first("record.ListOfPhotos")["PhotoUrl"],
        "priority_options": extract_options(priority=True),
        "options": extract_options(priority=False),
    }
    exploded = explode_records(feeds, "vehicles", received_at=col("received_at"))
    return exploded.select(
        *RECORD_METADATA_COLUMNS, "received_at", *alias_columns(columns)
    )


def flatten_stock_xml(files: DataFrame, provider: XmlProvider) -> DataFrame:
    """Flatten XML stock files into one row per item.

    Items are parsed twice: with the declared schema for list fields, and as maps to capture every child tag.
    """
    tag = provider.item_tag
    fields = provider.columns.values()
    fields_ddl = ", ".join(f"`{field.tag}`:{_xml_type(field)}" for field in fields)
    typed_items = lists.null_to_empty_array(
        parse_xml("body", f"`{tag}` array<struct<{fields_ddl}>>")[tag]
    )
    items = zip_with(
        parse_children("body", tag),
        typed_items,
        lambda texts, typed: make_struct(texts=texts, lists=typed),
    )
    unexpected_tags = lists.sorted_distinct(
        array_except(map_keys("record.texts"), lit([field.tag for field in fields]))
    )
    columns = {
        name: _flatten_field(field) for name, field in provider.columns.items()
    } | {"unexpected_tags": unexpected_tags}
    return explode_records(documents(files, items), "document").select(
        *RECORD_METADATA_COLUMNS, *alias_columns(columns)
    )


def inventory_csv_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    mapping: FieldMapping | None = None,
    region: str = "AU",
) -> DataFrame:
    """Ingest a partner's stock-list rows into the unified zone with typed values.

    `mapping` gives the partner's column for any of `STOCK_FIELDS` that it names differently; missing
    columns become null. Returns the new records.
    """
    # Read with the partner's own schema; `mapping` converts it to the standard fields.
    raw_rows = spark.read.parquet(table_path(source, "inventory_rows"))
    rows = landed.select(
        apply_mapping(
            raw_rows, {name: name for name in STOCK_FIELDS} | dict(mapping or {})
        )
    )
    with Warehouse(spark, target).run("inventory_rows_format") as run:
        unified = format_stock_rows(
            run.unseen_rows(rows, STOCK_LIST_KEY, "row_id", whole=False), region
        )
        unified = materialize(unified.withColumn("source", lit("inventory_rows")))
        INVENTORY_ZONE.publish(run, unified)
    return unified.select(
        "row_id",
        "dealer_code",
        "received_at",
        "vin",
        "stock_no",
        "colour",
        "new_or_used",
        "model_year",
        "mileage",
        "list_price",
        "photo_url",
        "options",
        "on_lot",
        "region",
    )


def inventory_json_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest JSON stock feeds into the unified zone, taking the dealer and timestamp from each file name.

    Reads the `stock_json` feed and quarantines unreadable and misnamed files. Options that the dealer
    marked as 'Priority' go in a separate column. Returns the new records.
    """
    files = read_feed(spark, source, "stock_json", landed, folder)
    return INVENTORY_ZONE.ingest("stock_json", files, format_stock_json, target).select(
        "file_id",
        "position",
        "dealer_code",
        "received_at",
        "vin",
        "stock_no",
        "model_year",
        "certified",
        "list_price",
        "new_or_used",
        "photo_url",
        "priority_options",
        "options",
    )


def inventory_xml_to_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
    provider: XmlProvider = STANDARD_PROVIDER,
) -> DataFrame:
    """Convert a provider's XML stock feed to CSV with one line per item, and report unmapped tags.

    `provider` defines the item tag and the columns; lists are joined with '|', and line breaks are removed.
    Reads the `stock_xml` feed, writes `flat_stock` partitioned by dealer, and returns the new items.
    """
    with Warehouse(spark, target).run("inventory_xml_to_csv") as run:
        files = run.unseen(
            read_feed(spark, source, "stock_xml", landed, folder), "file_id"
        )
        validated = materialize(flatten_stock_xml(files, provider))
        items = filter_accepted(validated)
        run.quarantine(validated.select(*RECORD_METADATA_COLUMNS))
        run.publish(
            FLAT_STOCK,
            items.select(*FLAT_STOCK.by, *FLAT_STOCK.order, *provider.columns),
        )
        unexpected_tags = items.select(
            "file_id", "path", explode("unexpected_tags").alias("tag")
        )
        run.report(
            "unexpected_tags", unexpected_tags.groupBy("file_id", "path", "tag").count()
        )
    return items.select("file_id", "position", *provider.columns, "unexpected_tags")


def _xml_type(field: XmlField) -> str:
    if not field.entry:
        return "string"
    members = ", ".join(f"`{member}`:string" for member in field.members)
    return f"struct<`{field.entry}`:array<{f'struct<{members}>' if members else 'string'}>>"


def _flatten_field(field: XmlField) -> Column:
    def to_single_line(text: Column) -> Column:
        return strip(translate(null_to_empty(text), "\r\n", ""))

    def format_entry(entry: Column) -> Column:
        return concat_ws(
            " ",
            *[
                concat(lit(f"{field.entry}_{m}: "), to_single_line(entry[m]))
                for m in field.members
            ],
        )

    if not field.entry:
        return to_single_line(try_element_at("record.texts", lit(field.tag)))
    entries = lists.null_to_empty_array(col("record.lists")[field.tag][field.entry])
    return array_join(
        transform(entries, format_entry if field.members else to_single_line), "|"
    )
