"""Load per-vehicle marketplace change events and enrich them with equipment options by specification code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from forecourt.functions import lists
from forecourt.functions.base import is_true, alias_columns
from forecourt.functions.text import empty, is_non_empty, empty_to_null
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import anti_join, lookup_join
from forecourt.operators.merge import MergePolicy
from forecourt.operators.rules import (
    filter_accepted,
    first_matching_rule,
    validate_rows,
)
from forecourt.sources.documents import parse_json_documents
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LandingRange
from forecourt.sources.links import with_link
from forecourt.sources.tables import read_feed, read_links
from forecourt.storage.layouts import FolderOutput, Table
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

LISTINGS = Table(
    "marketplace_inventory",
    """link_id bigint, vin string, file_id bigint, events bigint, stock_no string, list_price double,
    special_price double, exterior_colour string, mileage double, model_year int, on_lot boolean,
    certified boolean, dealer_code string, make string, model string, spec_code string, feed_at timestamp,
    first_feed_at timestamp""",
    key=("link_id", "vin"),
)
OPTION_CACHE = Table(
    "option_cache",
    "spec_code string, lookup_file_id bigint, options array<string>",
    key=["spec_code"],
)
PENDING_OPTION_CODES = Table("open_option_codes", "spec_code string")
CODES_TO_FETCH = FolderOutput("option_codes_to_fetch")

_EVENT_SCHEMA = """struct<
    SaleStatus:string, Seller:struct<Identifier:string>, Identification:array<struct<Type:string, Value:string>>,
    PriceList:array<struct<Type:string, Amount:double>>, OdometerReadings:array<struct<Value:double>>,
    Colours:array<struct<Location:string, Name:string>>, Certifications:array<string>,
    Specification:struct<SpecificationCode:string, Make:string, Model:string, ReleaseDate:struct<Year:int>>>"""


def read_events(files: DataFrame, links: DataFrame) -> DataFrame:
    """Parse and validate each event's vehicle state. The dealer comes from the seller field, not the landing folder."""
    event = col("document")
    column_exprs = {
        "dealer_code": event["Seller"]["Identifier"],
        "vin": lists.find_by_field(event["Identification"], "Type", "VIN")["Value"],
        "stock_no": lists.find_by_field(event["Identification"], "Type", "StockNumber")[
            "Value"
        ],
        "list_price": lists.find_by_field(event["PriceList"], "Type", "DAP")["Amount"],
        "special_price": lists.find_by_field(event["PriceList"], "Type", "EGC")[
            "Amount"
        ],
        "exterior_colour": lists.find_by_field(
            event["Colours"], "Location", "Exterior"
        )["Name"],
        "mileage": lists.find_last(event["OdometerReadings"])["Value"],
        "model_year": event["Specification"]["ReleaseDate"]["Year"],
        "make": event["Specification"]["Make"],
        "model": event["Specification"]["Model"],
        "spec_code": event["Specification"]["SpecificationCode"],
        "on_lot": event["SaleStatus"].eqNullSafe("For Sale"),
        "certified": is_true(size(event["Certifications"]) > 0),
    }
    events = parse_json_documents(files, _EVENT_SCHEMA).select(
        *FILE_ORDER, "path", "reason", *alias_columns(column_exprs)
    )
    return validate_rows(
        with_link(events, links, "inventory"),
        no_vin=empty("vin"),
        no_dealer=col("link_id").isNull(),
    )


def get_first_option_lookups(files: DataFrame) -> DataFrame:
    """Return the first parseable lookup response for each specification code."""
    responses = filter_accepted(
        parse_json_documents(
            files, "struct<code:string, results:array<struct<equipmentname:string>>>"
        )
    )
    column_exprs = {
        "spec_code": "document.code",
        "lookup_file_id": "file_id",
        "options": lists.filter_non_empty("document.results.equipmentname"),
    }
    lookups = responses.select(*FILE_ORDER, *alias_columns(column_exprs)).where(
        is_non_empty("spec_code")
    )
    return first_per_key(lookups, ["spec_code"], FILE_ORDER)


def attach_options(files: DataFrame, cache: DataFrame) -> DataFrame:
    """Join each parseable event to the cached options for its specification code, and add the lookup `outcome`."""
    events = filter_accepted(
        parse_json_documents(
            files, "struct<Specification:struct<SpecificationCode:string>>"
        )
    )
    event_codes = events.select(
        "file_id",
        empty_to_null("document.Specification.SpecificationCode").alias("spec_code"),
    )
    outcome = first_matching_rule(
        no_code=col("spec_code").isNull(), miss=col("lookup_file_id").isNull()
    )
    return lookup_join(event_codes, cache, ["spec_code"]).select(
        "file_id",
        "spec_code",
        outcome.otherwise("hit").alias("outcome"),
        "lookup_file_id",
        "options",
    )


def listing_event_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Upsert each vehicle's latest event. Events are incremental, so absent vehicles are not marked off-lot.

    Reads the `listing_event` feed and quarantines events that are malformed, have no VIN or match no
    active dealer. Updates and returns `marketplace_inventory`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("listing_event_load") as run:
        new_files = run.unseen(
            read_feed(spark, source, "listing_event", landed), "file_id"
        )
        events = run.stage(read_events(new_files, read_links(spark, source)))
        run.quarantine(
            events.select(*FILE_ORDER, "path", "dealer_code", "vin", "reason")
        )
        state_columns = [
            name
            for name in LISTINGS.schema.names
            if name not in (*LISTINGS.key, "events", "first_feed_at")
        ]
        versions = filter_accepted(events).selectExpr(
            "*", "1 AS events", "landed_at AS feed_at", "landed_at AS first_feed_at"
        )
        run.merge(
            LISTINGS,
            versions,
            FILE_ORDER,
            MergePolicy(
                latest=state_columns, first=["first_feed_at"], total=["events"]
            ),
        )
    return warehouse.read(LISTINGS).drop(
        "dealer_code", "make", "model", "spec_code", "feed_at", "first_feed_at"
    )


def listing_option_enrichment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Enrich events with cached equipment lists, and publish the codes that still need a lookup.

    Equipment depends only on the specification code, so all dealers share `option_cache`, which stores the
    first response per code from the `option_lookup` feed. Cache misses remain in `option_codes_to_fetch`
    until they are cached. Returns each event with an outcome of 'hit', 'miss' or 'no_code'.
    """
    with Warehouse(spark, target).run("listing_option_enrichment") as run:
        inserted = run.insert_missing(
            OPTION_CACHE,
            get_first_option_lookups(read_feed(spark, source, "option_lookup", landed)),
        )
        cache = run.read(OPTION_CACHE).union(inserted.result())
        enriched = materialize(
            attach_options(read_feed(spark, source, "listing_event", landed), cache)
        )
        cache_misses = (
            enriched.where("outcome = 'miss'")
            .select("spec_code")
            .union(run.read(PENDING_OPTION_CODES))
        )
        pending_codes = run.replace(
            PENDING_OPTION_CODES,
            anti_join(cache_misses.distinct(), cache, ["spec_code"]),
        )
        run.publish(CODES_TO_FETCH, pending_codes.result(), replace=True)
    return enriched
