"""Daily export of new and changed consumers to the matching partner."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from forecourt.functions.base import is_true, make_struct
from forecourt.functions.delimited import PIPE_CARET
from forecourt.functions.text import null_to_empty
from forecourt.functions.times import (
    parse_iso_local_timestamp,
    format_iso_timestamp,
    get_covering_run_times,
    utc_date,
)
from forecourt.operators.joins import lookup_join
from forecourt.plans.cdp.consumers import (
    CONSUMER_KEY,
    TEXT_COLUMNS,
    get_current_history,
    ext_consumer_id,
)
from forecourt.sources.landing import (
    ALL_TIME,
    LINE_ORDER,
    LandingRange,
    to_aware_datetime,
)
from forecourt.storage.layouts import FolderOutput
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

# Lookback windows overlap by 30 minutes so that rows landing during a run are not missed.
LOOKBACK = timedelta(hours=24, minutes=30)

# Maps the partner's header fields to our column names.
FILE_LAYOUT = {
    "ext_consumer_id": "ext_consumer_id",
    "DEALER_IDENTIFIER": "dealer_code",
    "PII": "pii",
    "PII_Type": "pii_type",
    "Record_Date": "record_date",
}
PII_FILES = FolderOutput(
    "pii_outbound",
    ["run_date", "dealer_code"],
    "text",
    one_file=True,
    order=["part"],
    omit=["part"],
)


def build_export_snapshots(history: DataFrame, runs: LandingRange) -> DataFrame:
    """Return a snapshot of each history row for every run whose lookback window covers it.

    Text columns that the row changed keep its values; the others take the consumer's values as of the run.
    Any change between a row and a run falls in that run's window, so only the window needs to be read.
    """
    window_start = runs.start and to_aware_datetime(runs.start) - LOOKBACK
    run_times = get_covering_run_times(
        "landed_at", timedelta(days=1), LOOKBACK, own_start=False
    )
    history_by_run = runs.select(
        LandingRange(window_start, runs.end)
        .select(history)
        .withColumn("run_at", explode(run_times)),
        "run_at",
    )
    join_keys = [*CONSUMER_KEY, "run_at"]
    state_at_run = history_by_run.groupBy(*join_keys).agg(
        max_by(struct(*TEXT_COLUMNS), struct(*LINE_ORDER)).alias("at_run")
    )
    column_exprs = {
        name: when(
            is_true(array_contains("changed_columns", name)), col(name)
        ).otherwise(col(f"at_run.{name}"))
        for name in TEXT_COLUMNS
    }
    return lookup_join(history_by_run, state_at_run, join_keys, "inner").withColumns(
        column_exprs
    )


def build_pii_lines(snapshots: DataFrame) -> DataFrame:
    """Unpivot to one row per PII value. Source fields are sent only if exactly one of the CRM and DMS IDs is set."""
    has_address = coalesce("address_1", "city", "zip").isNotNull()
    has_crm_id = col("crm_lead_id").isNotNull()
    has_single_source = has_crm_id != col("dms_consumer_id").isNotNull()
    address = to_json(
        make_struct(addressline1="address_1", city="city", zip="zip"),
        {"ignoreNullFields": "true"},
    )
    pii_fields = {
        "fName": col("first_name"),
        "lName": col("last_name"),
        "email": col("email"),
        "phone": col("phone"),
        "address": when(has_address, address),
        "crm_lead_id": when(has_single_source, col("crm_lead_id")),
        "dms_contact_id": when(has_single_source, col("dms_consumer_id")),
        "vendor_name": when(has_single_source, col("vendor_name")),
        "application_name": when(
            has_single_source, when(has_crm_id, "sales").otherwise("service")
        ),
    }
    iso_record_date = translate(substring("record_date", 1, 19), " ", "T")
    return snapshots.select(
        utc_date("run_at").alias("run_date"),
        "file_id",
        "line_no",
        inline(
            array(
                *[
                    make_struct(pii_type=lit(pii_type), pii=value)
                    for pii_type, value in pii_fields.items()
                ]
            )
        ),
        "dealer_code",
        ext_consumer_id(),
        when(parse_iso_local_timestamp(iso_record_date).isNotNull(), iso_record_date)
        .otherwise(format_iso_timestamp("landed_at"))
        .alias("record_date"),
    ).where("pii IS NOT NULL")


def write_pii_files(run: Run, lines: DataFrame) -> None:
    """Write the PII lines as delimited files with a header.

    The partner's format has no quoting, so lines whose values would break parsing are reported and not sent.
    """
    line = PIPE_CARET.line(*FILE_LAYOUT.values())
    fields = array(*map(null_to_empty, FILE_LAYOUT.values()))
    is_well_formed = (PIPE_CARET.fields(line) == fields) & ~line.rlike(r"[\r\n]")
    data_lines = lines.where(is_well_formed).select(
        *PII_FILES.by, lit(1).alias("part"), line.alias("line")
    )
    headers = data_lines.select(
        *PII_FILES.by, lit(0), lit(PIPE_CARET.separator.join(FILE_LAYOUT))
    ).distinct()
    run.publish(PII_FILES, data_lines.union(headers))
    run.report("unsendable", lines.where(~is_well_formed))


def pii_outbound_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    runs: LandingRange = ALL_TIME,
) -> DataFrame:
    """Export new and changed consumers for the midnight runs in `runs`, one file per run and dealer.

    The matching partner expects one line per PII value: names, email, phone, address and source
    system ID. Reads the history maintained by `consumer_load`, writes `pii_outbound`, and returns
    the lines not previously exported for their run.
    """
    snapshots = build_export_snapshots(get_current_history(spark, source, target), runs)
    with Warehouse(spark, target).run("pii_outbound_export") as run:
        lines = materialize(build_pii_lines(run.unseen(snapshots, "file_id", "run_at")))
        write_pii_files(run, lines)
    return lines.drop("record_date")
