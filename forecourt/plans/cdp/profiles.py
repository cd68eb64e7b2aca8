"""Consumer profiles: identity keys and scores from the matching partner."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    translate,
    when,
)

from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.delimited import PIPE_CARET
from forecourt.functions.text import (
    empty,
    is_non_empty,
    null_to_empty,
    empty_to_null,
    strip,
)
from forecourt.functions.times import get_covering_run_times, utc_date
from forecourt.operators.batching import (
    render_batch_files,
    get_batch_ranges,
    assign_batch_numbers,
)
from forecourt.operators.joins import semi_join, anti_join, lookup_join
from forecourt.operators.merge import MergePolicy, merge_versions
from forecourt.operators.ordered import running_last_non_null, aggregate_preceding_rows
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.cdp.consumers import (
    PRODUCTS,
    get_current_consumers,
    ext_consumer_id,
)
from forecourt.sources.documents import LINEAGE_COLUMNS, parse_delimited_rows
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LINE_ORDER, LandingRange
from forecourt.sources.links import get_active_links, with_link
from forecourt.sources.tables import read_delimited_feed, read_links
from forecourt.storage.layouts import (
    CSV_WITH_HEADER,
    FolderOutput,
    Table,
    WholeFileOutput,
)
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

PROFILE_KEY = ("dealer_code", "ext_consumer_id")
PROFILES = Table(
    "consumer_profiles",
    """dealer_code string, ext_consumer_id string, master_guid string, dealer_guid string, created_at timestamp,
    last_file_id bigint, files bigint, guid_conflict boolean, sales_score string, prev_sales_score string,
    service_score string, prev_service_score string, scored_at timestamp""",
    key=PROFILE_KEY,
)
SCORE_FILES = FolderOutput(
    "score_syndication", ["product", "run_date", "dealer_code"], "csv", CSV_WITH_HEADER
)
SUMMARY_BATCHES = WholeFileOutput("score_summary_batches", by=["dealer_code"])

SUMMARY_COLUMNS = ("dealer_guid", "sales_decile", "service_decile", "ext_consumer_id")
SYNDICATION_PERIOD = timedelta(minutes=5)
SYNDICATION_LOOKBACK = timedelta(minutes=6)

_SCORE_COLUMNS = [
    "sales_score",
    "prev_sales_score",
    "service_score",
    "prev_service_score",
    "scored_at",
]
_MATCH_POLICY = MergePolicy(
    latest=["master_guid", "dealer_guid", "last_file_id"],
    first=["created_at", *_SCORE_COLUMNS],
    total=["files"],
    greatest=["guid_conflict"],
)


def read_partner_lines(files: DataFrame, *columns: str) -> DataFrame:
    """Parse `columns` from the matching partner's files; malformed lines get a `reason` and their text in `raw`."""
    lines = parse_delimited_rows(files, PIPE_CARET, {name: name for name in columns})
    return lines.selectExpr(
        *LINEAGE_COLUMNS,
        "line_no",
        *columns,
        "reason",
        "if(reason IS NULL, NULL, line) AS raw",
    )


def parse_match_lines(files: DataFrame) -> DataFrame:
    """Parse match result files, which have one line per submitted PII value."""
    return read_partner_lines(
        files, "ext_consumer_id", "master_guid", "dealer_guid", "match_result"
    )


def build_match_versions(lines: DataFrame) -> DataFrame:
    """Build a profile version from each consumer's first match per file, as the partner sends one line per PII value."""
    matched = filter_accepted(lines).where(
        (col("match_result") == "1") & is_non_empty("ext_consumer_id")
    )
    guids = make_struct(
        master_guid=empty_to_null("master_guid"),
        dealer_guid=empty_to_null("dealer_guid"),
    )
    null_scores = {
        name: lit(None).cast(PROFILES.schema[name].dataType) for name in _SCORE_COLUMNS
    }
    return (
        matched.groupBy(*PROFILE_KEY, *FILE_ORDER)
        .agg(
            min_by(guids, "line_no").alias("guids"),
            (
                F.min(null_to_empty("master_guid"))
                != F.max(null_to_empty("master_guid"))
            ).alias("guid_conflict"),
        )
        .select(
            "*",
            "guids.*",
            *alias_columns(
                {"created_at": "landed_at", "last_file_id": "file_id", "files": lit(1)}
            ),
        )
        .withColumns(null_scores)
    )


def parse_summary_lines(files: DataFrame) -> DataFrame:
    """Parse the required columns from the partner's wide score summaries, stripping quotes and padding from ids."""
    cleaned_columns = {name: empty_to_null(name) for name in SUMMARY_COLUMNS}
    cleaned_columns["ext_consumer_id"] = strip(translate("ext_consumer_id", '"', ""))
    return validate_rows(
        read_partner_lines(files, *SUMMARY_COLUMNS).withColumns(cleaned_columns),
        blank_id=empty("ext_consumer_id"),
    )


def validate_score_lines(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join summary lines to stored profile scores and set a rejection `reason` on invalid lines."""
    scores = profiles.select(*PROFILE_KEY, "created_at", "sales_score", "service_score")
    lines = lookup_join(parse_summary_lines(files), scores, PROFILE_KEY)
    return validate_rows(
        lines, unknown_consumer=expr("created_at IS NULL OR created_at > landed_at")
    )


def apply_scores(profiles: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Apply score lines to profiles; `how` is 'inner' to return only matched profiles or 'left' to return all."""
    previous_deciles = {
        f"{product}_before": running_last_non_null(f"{product}_decile")
        for product in PRODUCTS
    }
    score_history = aggregate_preceding_rows(
        filter_accepted(lines), PROFILE_KEY, LINE_ORDER, **previous_deciles
    )
    updates = {
        "scored_at": coalesce("changed_at", "scored_at"),
        "dealer_guid": coalesce("guid", "dealer_guid"),
    }
    for product in PRODUCTS:
        new = col(f"{product}_decile")
        old = coalesce(f"{product}_before", f"{product}_score")
        score_history = score_history.withColumn(
            product,
            when(new.isNotNull() & ~new.eqNullSafe(old), make_struct(new=new, old=old)),
        )
        updates[f"{product}_score"] = coalesce(f"{product}.new", f"{product}_score")
        updates[f"prev_{product}_score"] = expr(
            f"if({product} IS NULL, prev_{product}_score, {product}.old)"
        )

    changed_at = when(coalesce(*PRODUCTS).isNotNull(), col("landed_at"))
    score_history = score_history.withColumns(
        {"changed_at": changed_at, "guid": col("dealer_guid")}
    )
    latest_changes = merge_versions(
        score_history,
        PROFILE_KEY,
        LINE_ORDER,
        MergePolicy(latest_known=[*PRODUCTS, "changed_at", "guid"]),
    )
    return PROFILES.conform(
        profiles.join(latest_changes, list(PROFILE_KEY), how).withColumns(updates)
    )


def get_current_profiles(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Read profiles from `target`, or compute them from all of `source` if no target is given."""
    if target:
        return Warehouse.existing(spark, target).read(PROFILES)
    versions = build_match_versions(
        parse_match_lines(read_delimited_feed(spark, source, "match_result"))
    )
    profiles = materialize(
        merge_versions(versions, PROFILE_KEY, FILE_ORDER, _MATCH_POLICY)
    )
    lines = materialize(
        validate_score_lines(
            read_delimited_feed(spark, source, "score_summary"), profiles
        )
    )
    return apply_scores(profiles, lines, "left")


def identity_match_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Upsert identity keys from new match results, and flag consumers with conflicting master GUIDs in one file.

    Loads only successful matches from the `match_result` feed. A later file overwrites both keys and
    leaves scores unchanged. Maintains `consumer_profiles` and returns its identity columns.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("identity_match_load") as run:
        files = run.unseen(
            read_delimited_feed(spark, source, "match_result", landed, folder),
            "file_id",
        )
        lines = run.stage(parse_match_lines(files))
        run.merge(PROFILES, build_match_versions(lines), FILE_ORDER, _MATCH_POLICY)
        run.quarantine(lines.select(*LINEAGE_COLUMNS, "line_no", "raw", "reason"))
    return warehouse.read(PROFILES).drop(*_SCORE_COLUMNS)


def score_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Load new match results, then new score summaries, retaining the previous value of each changed score.

    Sales and service scores are updated independently, and empty scores are ignored. Lines for
    consumers who had no profile yet are quarantined, and files with no valid lines are reported.
    Returns the scores of all profiles.
    """
    warehouse = Warehouse(spark, target)
    identity_match_load(spark, source, warehouse.root, landed)
    with warehouse.run("score_update") as run:
        files = run.unseen(
            read_delimited_feed(spark, source, "score_summary", landed, folder),
            "file_id",
        )
        lines = run.stage(validate_score_lines(files, run.read(PROFILES)))
        run.quarantine(
            lines.select(
                *LINEAGE_COLUMNS, "line_no", "ext_consumer_id", "raw", "reason"
            )
        )
        line_counts = lines.groupBy(*LINEAGE_COLUMNS).agg(
            count("*").alias("lines"), count("reason").alias("skipped")
        )
        run.report(
            "skipped_files", line_counts.where("skipped = lines").drop("skipped")
        )
        run.upsert(PROFILES, apply_scores(run.read(PROFILES), lines, "inner"))
    return warehouse.read(PROFILES).select(*PROFILE_KEY, *_SCORE_COLUMNS)


def score_summary_batching(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Project active dealers' score summaries to `SUMMARY_COLUMNS` and split them into CSV files of `batch_size` rows.

    Writes `score_summary_batches` partitioned by dealer. Malformed lines and lines without an id are quarantined,
    and files from inactive dealers are reported. Returns each batch's line range and row count.
    """
    active_dealers = get_active_links(read_links(spark, source), "cdp")
    with Warehouse(spark, target).run("score_summary_batching") as run:
        files = run.unseen(
            read_delimited_feed(spark, source, "score_summary", landed, folder),
            "file_id",
        )
        run.report(
            "inactive_dealers",
            anti_join(
                files.select(*LINEAGE_COLUMNS).distinct(),
                active_dealers,
                ["dealer_code"],
            ),
        )
        lines = run.stage(
            parse_summary_lines(semi_join(files, active_dealers, ["dealer_code"]))
        )
        run.quarantine(lines.select(*LINEAGE_COLUMNS, "line_no", "raw", "reason"))
        batched = materialize(
            assign_batch_numbers(
                filter_accepted(lines), ["file_id"], ["line_no"], batch_size
            )
        )
        run.publish(
            SUMMARY_BATCHES,
            render_batch_files(batched, SUMMARY_COLUMNS, SUMMARY_BATCHES.by),
        )
    return get_batch_ranges(batched)


def score_syndication(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    runs: LandingRange = ALL_TIME,
) -> DataFrame:
    """Export changed scores for the five-minute runs in `runs`; each product receives only its own score.

    Run windows overlap by one minute, so a profile can appear in two runs. Reads the stored profiles and consumers,
    writes `score_syndication` partitioned by product, date and dealer, and returns the newly exported rows.
    """
    run_times = get_covering_run_times(
        "scored_at", SYNDICATION_PERIOD, SYNDICATION_LOOKBACK
    )
    changed_profiles = runs.select(
        get_current_profiles(spark, source, target).withColumn(
            "run_at", explode(run_times)
        ),
        "run_at",
    )
    consumers = get_current_consumers(spark, source, target).select(
        "dealer_code", "product", "customer_id", ext_consumer_id()
    )
    product_profiles = changed_profiles.join(consumers, list(PROFILE_KEY))
    scores = {
        f"{name}_score": when(col("product") == name, col(f"{name}_score"))
        for name in PRODUCTS
    }
    export_rows = materialize(
        with_link(
            product_profiles,
            read_links(spark, source),
            "cdp",
            "inner",
            account_id="account_id",
        ).select(
            "run_at",
            "dealer_code",
            "product",
            "customer_id",
            "account_id",
            *alias_columns(scores),
        )
    )
    with Warehouse(spark, target).run("score_syndication") as run:
        unsent_rows = run.unseen(
            export_rows, "dealer_code", "product", "customer_id", time="run_at"
        )
        run.publish(SCORE_FILES, unsent_rows.withColumn("run_date", utc_date("run_at")))
    return unsent_rows
