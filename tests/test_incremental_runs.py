"""Test that daily runs, overlapping ranges and reruns produce the same result as a single full load."""

import threading
from contextlib import nullcontext
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from forecourt import jobs
from forecourt.plans.dms.repair_orders import REPAIR_ORDERS
from forecourt.session import LARGE_TABLE_BYTES
from forecourt.sources.landing import LandingRange
from tests.examples import bind_example_args
from tests.models import expected_rows
from tests.support import assert_same_rows, drop_nondeterministic_columns, collect_rows

OVERLAPPING_RANGES = [
    LandingRange(end="2025-02-20"),
    LandingRange("2025-02-15", "2025-03-10"),
    LandingRange("2025-03-01"),
]
LOAD_JOBS = """
    repair_order_load repair_order_op_code_load repair_order_all_feeds_load vehicle_sale_load
    vehicle_sale_all_feeds_load deal_consumer_load appointment_load appointment_all_feeds_load service_contract_load
    customer_optin_backfill lead_load lead_all_feeds_load crm_consumer_upsert lead_update_apply
    lead_salesperson_sync lead_activity_load listing_event_load inventory_snapshot_load consumer_load
    score_update privacy_request_completion booking_load customer_optin_requests""".split()
# All load jobs run concurrently against one warehouse; these share a table with another job and need a lock.
SHARED_TABLES = {
    **dict.fromkeys(["repair_order_op_code_load", "appointment_load"], "op_codes"),
    **dict.fromkeys(["lead_load", "lead_update_apply"], "leads"),
    **dict.fromkeys(
        ["customer_optin_backfill", "customer_optin_requests"], "dms_customers"
    ),
}
# Load jobs that run in isolation because their writes would affect the results of the jobs above.
STANDALONE_LOAD_JOBS = """
    identity_match_load inventory_json_load inventory_all_feeds_load crm_consumer_patch polled_lead_load
    partner_lead_update_apply""".split()
# Jobs that read warehouse tables, mapped to the upstream load jobs that populate those tables.
READER_JOB_DEPENDENCIES = {
    "repair_order_search": ["repair_order_load", "repair_order_op_code_load"],
    "source_table_reconciliation": ["repair_order_load"],
    "vehicle_sale_search": ["vehicle_sale_load"],
    "vehicle_sale_reconciliation": ["vehicle_sale_load"],
    "appointment_search": ["appointment_load", "service_contract_load"],
    "appointment_conversion": ["appointment_load", "repair_order_load"],
    "inventory_search": ["inventory_snapshot_load"],
    "lead_activity_search": ["lead_activity_load"],
    "consumer_audit_log": ["consumer_load"],
    "pii_outbound_export": ["consumer_load"],
    "score_syndication": ["consumer_load", "score_update"],
    "crm_consumer_search": ["crm_consumer_upsert"],
    "booking_search": ["booking_load"],
    "booking_reconcile": ["booking_load"],
}
# Jobs that return only the records processed in the current run.
EXPORT_JOBS = """
    repair_order_lines_format repair_order_xml_format inventory_csv_format lead_xml_format lead_adf_export
    lead_webhook_payloads appointment_adf_export consumer_file_batching sales_consumer_enrichment
    privacy_response_export score_summary_batching credential_redaction""".split()


@pytest.fixture(scope="module")
def shared_target(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def loaded(spark, damaged_whole_files, shared_target):
    """Return a memoized function that runs a load job over all ranges and returns the result after each range."""
    results = {}
    locks = {table: threading.Lock() for table in SHARED_TABLES.values()}

    def run_load(job):
        if job not in results:
            run_job = getattr(jobs, job)
            with locks.get(SHARED_TABLES.get(job), nullcontext()):
                results[job] = [
                    run_job(spark, damaged_whole_files, shared_target, landing_range)
                    for landing_range in OVERLAPPING_RANGES
                ]
        return results[job]

    return run_load


@pytest.mark.parametrize("job", LOAD_JOBS)
def test_incremental_loads_match_full_load(
    loaded, damaged_whole_files, side_by_side, job
):
    def check(job):
        assert_same_rows(
            drop_nondeterministic_columns(job, loaded(job)[-1]),
            expected_rows(job, damaged_whole_files),
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "job",
    [
        "repair_order_load",
        "vehicle_sale_load",
        "appointment_load",
        "consumer_audit_log",
    ],
)
def test_incremental_loads_into_large_tables_match_full_load(
    spark, damaged_whole_files, target, settings, side_by_side, job
):
    def check(job):
        for landing_range in OVERLAPPING_RANGES:
            result_df = getattr(jobs, job)(
                spark, damaged_whole_files, f"{target}/{job}", landing_range
            )
        assert_same_rows(
            drop_nondeterministic_columns(job, result_df),
            expected_rows(job, damaged_whole_files),
        )

    with settings({LARGE_TABLE_BYTES: "0"}):
        side_by_side(check)


@pytest.mark.parametrize("job", READER_JOB_DEPENDENCIES)
def test_warehouse_and_raw_tables_produce_same_results(
    spark, loaded, damaged_whole_files, shared_target, job
):
    for load_job in READER_JOB_DEPENDENCIES[job]:
        loaded(load_job)
    result_df = bind_example_args(job)(spark, damaged_whole_files, shared_target)
    assert_same_rows(result_df, expected_rows(job, damaged_whole_files))


@pytest.mark.parametrize("job", STANDALONE_LOAD_JOBS)
def test_standalone_incremental_loads_match_full_load(
    spark, damaged_whole_files, target, side_by_side, job
):
    def check(job):
        for landing_range in OVERLAPPING_RANGES[0], LandingRange("2025-02-15"):
            result_df = getattr(jobs, job)(
                spark, damaged_whole_files, f"{target}/{job}", landing_range
            )
        assert_same_rows(result_df, expected_rows(job, damaged_whole_files))

    side_by_side(check)


@pytest.mark.parametrize("job", EXPORT_JOBS)
def test_incremental_runs_export_each_record_exactly_once(
    spark, damaged_whole_files, target, side_by_side, job
):
    def check(job):
        run_job = getattr(jobs, job)
        results = [
            run_job(spark, damaged_whole_files, f"{target}/{job}", landing_range)
            for landing_range in OVERLAPPING_RANGES
        ]
        assert_same_rows(
            drop_nondeterministic_columns(job, reduce(DataFrame.union, results)),
            expected_rows(job, damaged_whole_files),
        )

    side_by_side(check)


@pytest.mark.parametrize("job", ["pii_outbound_export", "score_syndication"])
def test_scheduled_runs_are_exported_exactly_once(spark, sample, target, job):
    jobs.consumer_load(spark, sample, target)
    jobs.score_update(spark, sample, target)
    results = [
        getattr(jobs, job)(spark, sample, target, run_range)
        for run_range in OVERLAPPING_RANGES
    ]
    assert_same_rows(reduce(DataFrame.union, results), expected_rows(job, sample))


def test_repair_order_ids_are_unique_and_stable_across_loads(loaded):
    ids = [
        set(collect_rows(df.select("link_id", "ro_no", "repair_order_id")))
        for df in loaded("repair_order_load")
    ]
    assert ids[0] < ids[1] < ids[2]
    assert len({order_id for *_, order_id in ids[2]} - {None}) == len(ids[2])


def test_op_code_ids_are_unique_and_stable_across_loads(loaded):
    entries = [
        set(
            collect_rows(
                df.select("link_id", "op_code", "op_desc", "op_code_id").dropna()
            )
        )
        for df in loaded("repair_order_op_code_load")
    ]
    assert entries[0] < entries[1] < entries[2]
    assert (
        len({entry[:3] for entry in entries[2]})
        == len({entry[3] for entry in entries[2]})
        == len(entries[2])
    )


def test_sales_are_copied_exactly_once_across_file_id_ranges(spark, sample, target):
    expected = expected_rows("sale_import_copy", sample)
    file_ids = sorted(sale[0] for sale in expected)
    for max_file_id in (
        file_ids[3],
        file_ids[3],
        file_ids[1],
        file_ids[30],
        None,
        None,
    ):
        copied_df = jobs.sale_import_copy(spark, sample, target, max_file_id)
    assert_same_rows(copied_df, expected)
