"""Backfill a dealer's historical data: plan the daily pulls and split large exports into chunks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    date_sub,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    to_json,
    when,
)

from forecourt.functions import lists
from forecourt.functions.delimited import CRLF, lines
from forecourt.functions.json_text import is_object, set_json_field, set_variant_field
from forecourt.functions.paths import path_date
from forecourt.functions.text import is_non_empty
from forecourt.operators.batching import assign_chunk_numbers
from forecourt.operators.joins import flag_matches, anti_join, lookup_join
from forecourt.operators.ordered import aggregate_preceding_rows, total
from forecourt.operators.rules import filter_accepted
from forecourt.operators.sizing import repartition_if_small
from forecourt.sources.documents import (
    LINEAGE_COLUMNS,
    parse_json_documents,
    explode_records,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.links import get_active_links, link_setting
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import read_delimited_feed, read_feed, read_links
from forecourt.storage.layouts import Table, WholeFileOutput
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

SEVEN_YEARS_IN_DAYS = 2555
MAX_CHUNK_BYTES = 30 << 20
PULL_TASKS = Table(
    "historical_pull_tasks",
    "dealer_code string, pull_date date, finishes boolean",
    key=("dealer_code", "pull_date"),
)
PULL_LINKS = Table("historical_pull_links", SCHEMAS["dealer_links"], key=["link_id"])
CHUNKS = WholeFileOutput("history_chunks", by=["dealer_code"])
JSON_CHUNKS = WholeFileOutput("history_json_chunks", by=["dealer_code"])


def filter_import_enabled_links(links: DataFrame) -> DataFrame:
    """Return the active links whose historical import is enabled."""
    return get_active_links(links, "dms").where(
        link_setting("historical_pull.status") == "ENABLED"
    )


def build_pull_calendar(
    links: DataFrame, bundles: DataFrame, run_date: date, days: int
) -> DataFrame:
    """Return one row per import-enabled dealer and past date, flagged `done` if a bundle exists for that date."""
    dealers = filter_import_enabled_links(links).select("dealer_code").distinct()
    calendar = dealers.withColumn(
        "days_back", explode(sequence(lit(1), lit(days), lit(1)))
    )
    calendar = calendar.select(
        "dealer_code",
        date_sub(lit(run_date), "days_back").alias("pull_date"),
        "days_back",
    )
    completed_pulls = bundles.where(is_non_empty("body")).select(
        "dealer_code", path_date().alias("pull_date")
    )
    planned_pulls = flag_matches(
        calendar, completed_pulls, ["dealer_code", "pull_date"], "done"
    )
    return planned_pulls.withColumn("finishes", col("days_back") == days)


def split_files(files: DataFrame, max_bytes: int) -> DataFrame:
    """Split CSV files into one row per chunk. Accepts whole files (in `body`) or one row per line."""
    if "body" in files.columns:
        non_empty_lines = posexplode(array_remove(lines("body"), "")).alias(
            "line_no", "line"
        )
        files = repartition_if_small(files, "file_id").select(
            "file_id", "dealer_code", non_empty_lines
        )
    else:
        files = files.where("line <> ''")
    rows = materialize(
        files.select("file_id", "dealer_code", col("line_no").alias("place"), "line")
    )
    headers = rows.where("place = 0").select(
        "file_id", concat("line", lit(f",dms_id{CRLF}")).alias("opening")
    )
    items = (
        rows.where("place > 0")
        .withColumn("item", concat_ws(",", "line", "dealer_code"))
        .drop("line")
    )
    return _pack_chunks(items, headers, CRLF, "", max_bytes)


def split_arrays(records: DataFrame, max_bytes: int) -> DataFrame:
    """Like `split_files`, for `explode_records` output. Each chunk is a JSON array with the dealer code in every object."""
    record = col("record")
    item = to_json(
        when(
            is_object(record), set_variant_field(record, ["dms_id"], col("dealer_code"))
        ).otherwise(record)
    )
    items = materialize(
        records.select(
            "file_id", "dealer_code", col("position").alias("place"), item.alias("item")
        )
    )
    prefixes = items.where("place = 1").select("file_id", lit("[\n").alias("opening"))
    return _pack_chunks(items, prefixes, ",\n", "\n]", max_bytes)


def historical_backfill_plan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_date: date,
    days: int = SEVEN_YEARS_IN_DAYS,
) -> DataFrame:
    """Plan one pull per past day for dealers whose import is enabled, and queue those that haven't landed.

    The plan covers the `days` before `run_date`. Stores pending pulls in `historical_pull_tasks` and
    the links, marked IN_PROGRESS, in `historical_pull_links`; later runs skip those links.
    Returns the full plan.
    """
    updated_metadata = set_json_field(
        "metadata", ["historical_pull", "status"], "IN_PROGRESS"
    )
    with Warehouse(spark, target).run("historical_backfill_plan") as run:
        links = anti_join(
            read_links(spark, source), run.read(PULL_LINKS), PULL_LINKS.key
        )
        plan = build_pull_calendar(
            links, read_feed(spark, source, "ro_bundle"), run_date, days
        )
        run.insert_missing(PULL_TASKS, plan.where("NOT done"))
        run.append(
            PULL_LINKS,
            filter_import_enabled_links(links).withColumn("metadata", updated_metadata),
        )
    return plan


def history_file_split(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Split historical CSV exports into files of at most `max_bytes`, each with the header and the dealer code.

    Lines are passed through unparsed, and a line that exceeds the limit gets its own file. Reads the
    `ro_history` feed, writes `history_chunks` partitioned by dealer, and returns each chunk's line range
    and size.
    """
    with Warehouse(spark, target).run("history_file_split") as run:
        files = run.unseen(
            read_delimited_feed(spark, source, "ro_history", landed, folder), "file_id"
        )
        chunks = materialize(split_files(files, max_bytes))
        run.publish(CHUNKS, chunks.select("dealer_code", "text"))
    return _compute_chunk_ranges(chunks, "line")


def history_json_split(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
    feed: str = "ro_json",
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Split JSON exports into arrays of at most `max_bytes`, adding the dealer code to every record.

    A record that exceeds the limit gets its own file. Writes the chunks to `history_json_chunks`
    partitioned by dealer, quarantines unparseable files, and returns each chunk's record range
    and size.
    """
    with Warehouse(spark, target).run("history_json_split") as run:
        files = run.unseen(read_feed(spark, source, feed, landed, folder), "file_id")
        records = run.stage(
            explode_records(parse_json_documents(files, "array<variant>"), "document")
        )
        run.quarantine(records.select(*LINEAGE_COLUMNS, "reason"))
        chunks = materialize(split_arrays(filter_accepted(records), max_bytes))
        run.publish(JSON_CHUNKS, chunks.select("dealer_code", "text"))
    return _compute_chunk_ranges(chunks, "record")


def _pack_chunks(
    items: DataFrame, prefixes: DataFrame, separator: str, suffix: str, max_bytes: int
) -> DataFrame:
    """Pack each file's items into chunks wrapped in its `opening` and `suffix`. `text` omits the final line ending.

    No task holds more than one chunk's text.
    """
    capacity = (
        max_bytes - octet_length("opening") - len(suffix) - len(CRLF) + len(separator)
    )
    sized_items = lookup_join(
        items,
        prefixes.select("file_id", capacity.cast("bigint").alias("room")),
        ["file_id"],
        "inner",
    )
    sized_items = sized_items.withColumn(
        "size", octet_length("item").cast("bigint") + len(separator)
    )
    chunks = assign_chunk_numbers(sized_items).groupBy(
        "file_id", "dealer_code", "chunk_no"
    )
    chunks = chunks.agg(lists.collect_in_order("item", "place").alias("content"))
    text = concat("opening", array_join("content", separator), lit(suffix))
    return lookup_join(chunks, prefixes, ["file_id"], "inner").select(
        "file_id",
        "dealer_code",
        "chunk_no",
        size("content").alias("items"),
        (octet_length(text).cast("bigint") + len(CRLF)).alias("size_bytes"),
        text.alias("text"),
    )


def _compute_chunk_ranges(chunks: DataFrame, item_name: str) -> DataFrame:
    chunk_offsets = aggregate_preceding_rows(
        chunks.drop("text"), ["file_id"], ["chunk_no"], before=total("items")
    )
    return chunk_offsets.selectExpr(
        "file_id",
        "chunk_no",
        f"int(nvl(before, 0) + 1) AS first_{item_name}",
        f"int(nvl(before, 0) + items) AS last_{item_name}",
        "size_bytes",
    )
