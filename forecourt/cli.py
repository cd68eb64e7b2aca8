"""Command-line interface with one subcommand per job, exposing the job's parameters as options.

Jobs that report on a date or timestamp require it as an argument. Those options default to the values for
today's run, so a scheduler does not need to pass them.
"""

import argparse
import inspect
import json
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType

from forecourt import jobs
from forecourt.plans.crm.catalog import LEAD_EVENT_ZONE, LEAD_ZONE
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    REPAIR_ORDER_ZONE,
    VEHICLE_SALE_ZONE,
)
from forecourt.plans.inventory.catalog import INVENTORY_ZONE
from forecourt.plans.inventory.stock_formats import XmlField, XmlProvider
from forecourt.session import build_session
from forecourt.sources.landing import LandingRange, to_aware_datetime
from forecourt.storage.warehouse import Warehouse
from forecourt.streaming.runner import IngestConfig


def parse_landing_range(text: str) -> LandingRange:
    start, end = text.split("..")
    return LandingRange(
        to_aware_datetime(start) if start else None,
        to_aware_datetime(end) if end else None,
    )


def intake(text: str) -> IngestConfig:
    return (
        IngestConfig(**json.loads(text))
        if text.startswith("{")
        else IngestConfig(inbox=text)
    )


def parse_xml_provider(text: str) -> XmlProvider:
    config = json.loads(text)
    return XmlProvider(
        config["item_tag"],
        {name: XmlField(**field) for name, field in config["columns"].items()},
    )


# Maps each option type to its (parser, metavar). Other types are parsed as JSON.
_ARG_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    date: (date.fromisoformat, "DATE"),
    datetime: (to_aware_datetime, "TIME"),
    LandingRange: (parse_landing_range, "START..END"),
    IngestConfig: (intake, "INBOX|JSON"),
    XmlProvider: (parse_xml_provider, "JSON"),
}
_SHARED_OPTIONS = {
    "source": "the folder of the raw tables",
    "target": "the warehouse folder; without one, nothing is kept",
    "zone": "the warehouse that the formatters wrote to, if it isn't the target",
    "landed": "the landing times to take; either end may be left out",
    "folder": "read the partner's files in this folder in place of the raw table",
    "intake": "the folder to watch, or an object with inbox, every, files_per_batch and bytes_per_slice",
    "provider": 'as in {"item_tag": "item", "columns": {"images": {"tag": "images", "entry": "imageurl"}}}',
}
_ZONES = (
    REPAIR_ORDER_ZONE,
    VEHICLE_SALE_ZONE,
    APPOINTMENT_ZONE,
    LEAD_ZONE,
    LEAD_EVENT_ZONE,
    INVENTORY_ZONE,
)


def get_daily_defaults(now: datetime) -> dict[str, object]:
    """Return defaults for the jobs' date and time parameters, keyed by parameter name."""
    today = now.date()
    return {
        "now": now,
        **dict.fromkeys(["run_date", "check_date", "first_check", "last_check"], today),
        **dict.fromkeys(["first_day", "last_day"], today - timedelta(days=1)),
    }


def build_parser(now: datetime | None = None) -> argparse.ArgumentParser:
    defaults = get_daily_defaults(now or datetime.now(UTC))
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Unify the data feeds of vehicle dealers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__.splitlines()[0],
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(
                subparser,
                parameter.replace(
                    default=defaults.get(parameter.name, parameter.default)
                ),
            )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
    subparser = subparsers.add_parser("compact", help=compact.__doc__)
    subparser.add_argument("--target", required=True)
    subparser.add_argument("--min-folders", type=int, default=16)
    return parser


def compact(warehouse: Warehouse, min_folders: int) -> list[str]:
    """Compact tables and unified zones that have accumulated folders from many runs."""
    zones = [
        zone for zone in _ZONES if len(warehouse.folders(zone.name)) >= min_folders
    ]
    for zone in zones:
        zone.compact(warehouse)
    return warehouse.compact(min_folders) + [zone.name for zone in zones]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either preview its result or write it to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    spark = build_session()
    if job_name == "compact":
        print(
            *compact(Warehouse(spark, options["target"]), options["min_folders"]),
            sep="\n",
        )
        return
    result_folder = options.pop("result")
    result_df = getattr(jobs, job_name)(spark, **options)
    if result_folder:
        result_df.write.parquet(result_folder)
    else:
        result_df.show()


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    param_types = (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else (annotation,)
    )
    parse_fn, metavar = _ARG_PARSERS.get(param_types[0], (json.loads, "JSON"))

    def parse_value(text: str):
        try:
            return (
                None if NoneType in param_types and text == "null" else parse_fn(text)
            )
        except (KeyError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(
                f"{text!r} is no valid {metavar}"
            ) from error

    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=parse_value,
        metavar=metavar,
        required=required,
        default=None if required else parameter.default,
        help=_SHARED_OPTIONS.get(
            parameter.name, None if required else f"default: {parameter.default}"
        ),
    )
