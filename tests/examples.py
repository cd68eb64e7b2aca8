"""Example job arguments for which the reference models and each job's reference SQL define expected results."""

from collections.abc import Callable
from datetime import date
from functools import partial

from forecourt import jobs
from forecourt.sources.landing import LandingRange

_TWO_MONTH_RANGE = {"first_day": date(2025, 2, 1), "last_day": date(2025, 3, 31)}
EXAMPLE_ARGS = {
    "appointment_search": {
        "filters": {"slot_date_start": "2025-03-01", "slot_date_end": "2025-03-31"}
    },
    "booking_reconcile": {"now": "2025-04-01"},
    "historical_backfill_plan": {"run_date": date(2025, 4, 1)},
    "history_file_split": {"max_bytes": 2048},
    "inventory_legacy_id_join": {"marketplace": "mica"},
    "inventory_search": {"on_lot": False, "page_size": 20},
    "lead_search": {
        "caller": "heron",
        "landed": LandingRange("2025-03-01", "2025-04-01"),
    },
    "missing_data_report": _TWO_MONTH_RANGE,
    "missing_files_report": _TWO_MONTH_RANGE,
    "missing_weekly_summary": {
        "first_check": date(2025, 2, 11),
        "last_check": date(2025, 4, 1),
    },
    "repair_order_replay": {"landed": LandingRange("2025-02-01", "2025-03-01")},
    "repair_order_search": {
        "filters": {
            "open_date_start": "2025-02-10",
            "open_date_end": "2025-03-20",
            "partner": "alder",
        }
    },
    "stale_exports_report": {"now": "2025-04-01"},
    "unanswered_pii_files": {"check_date": date(2025, 4, 1)},
    "vehicle_sale_search": {
        "filters": {
            "sale_date_start": "2025-02-01",
            "sale_date_end": "2025-03-25",
            "payment_type": "LOAN",
        }
    },
}


def bind_example_args(job_name: str) -> Callable:
    return partial(getattr(jobs, job_name), **EXAMPLE_ARGS.get(job_name, {}))
