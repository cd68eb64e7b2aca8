import ast
import re
from datetime import UTC, date, datetime, timedelta

from tests.models import dms_formats
from tests.models.basics import (
    get_list,
    date_range,
    first,
    get,
    group_by,
    last,
    get_link_setting,
    lower,
    model,
    paginate,
    path_date,
    read_json,
    sorted_set,
    split_fields,
    text_lines,
    trim,
)

REPORT_DAYS = date_range(date(2025, 2, 1), date(2025, 3, 31))


def products(link):
    syndications = get_link_setting(link, "syndications", dict) or {}
    return sorted(
        name for name, config in syndications.items() if get(config, "active", bool)
    )


@model
def dealer_config_pages(t):
    for domain, links in group_by(t.active(), lambda link: link.domain).items():
        for link, page, page_count in paginate(
            sorted(links, key=lambda link: (link.created_at, link.link_id)), 100
        ):
            yield (
                *(
                    link.link_id,
                    domain,
                    link.partner,
                    link.dealer_name,
                    page,
                    len(links),
                    page_count,
                ),
                *[
                    get_link_setting(link, path) or None
                    for path in ("historical_pull.status", "oem_partner.name")
                ],
                *(
                    products(link),
                    sorted_set(
                        get(entry, "service_type") for entry in link.op_codes or []
                    ),
                ),
            )


@model
def missing_data_report(t):
    feeds = {
        ("dms", "repair_order"): t.ro_lines,
        ("dms", "vehicle_sale"): t.deal_records,
        ("crm", "new_lead"): t.lead_records,
        ("crm", "lead_update"): [
            change for change in t.lead_changes if change.kind == "lead"
        ],
        ("crm", "activity"): [
            change for change in t.lead_changes if change.kind == "activity"
        ],
    }
    for (domain, data_type), rows in feeds.items():
        received_keys = {(row.dealer_code, row.landed_at.date()) for row in rows}
        for partner, links in group_by(
            t.active(domain), lambda link: link.partner
        ).items():
            for day in REPORT_DAYS:
                if missing_dealers := [
                    link.dealer_id
                    for link in links
                    if (link.dealer_code, day) not in received_keys
                ]:
                    yield day, data_type, partner, len(missing_dealers), len(
                        links
                    ), sorted(set(missing_dealers))


@model
def missing_files_report(t):
    for partner in {link.partner for link in t.dealer_links if link.domain == "dms"}:
        partner_files = [
            file for file in t.landed_files if file.path.split("/")[0] == partner
        ]
        for file_type, prefix in (("repair_order", "ro_"), ("vehicle_sale", "sale_")):
            file_dates = {
                path_date(file.path)
                for file in partner_files
                if file.feed.startswith(prefix)
            } - {None}
            for day in set(REPORT_DAYS) - file_dates:
                yield partner, file_type, day, max(
                    (d for d in file_dates if d < day), default=None
                )


@model
def missing_weekly_summary(t):
    files_by_dealer = group_by(t.files("score_summary"), lambda file: file.dealer_code)
    for link in t.active("cdp"):
        file_dates = {
            path_date(file.path) for file in files_by_dealer[link.dealer_code]
        } - {None}
        for check_date in date_range(date(2025, 2, 11), date(2025, 4, 1), 7):
            if not file_dates & set(
                date_range(check_date - timedelta(7), check_date - timedelta(1))
            ):
                yield check_date, link.link_id, link.dealer_code, max(
                    (d for d in file_dates if d < check_date), default=None
                )


@model
def unanswered_pii_files(t):
    response_keys = {
        (file.dealer_code, path_date(file.path)) for file in t.files("match_result")
    }
    for file in t.files("pii_listing"):
        sent_date = path_date(file.path)
        if (
            sent_date
            and sent_date <= date(2025, 3, 30)
            and (file.dealer_code, sent_date) not in response_keys
        ):
            yield file.file_id, file.dealer_code, sent_date, file.path


@model
def stale_exports_report(t):
    now = datetime(2025, 4, 1, tzinfo=UTC)
    last_exports = {
        (f.dealer_code, f.path.split("/")[0]): f.landed_at
        for f in t.files("export_listing")
        if f.landed_at <= now
    }
    for link in t.active("inventory"):
        for product in products(link):
            exported_at = last_exports.get((link.dealer_code, product))
            if not exported_at or now - exported_at > timedelta(hours=24):
                yield link.link_id, product, link.dealer_name, (
                    "stale" if exported_at else "missing"
                ), exported_at


@model
def source_table_reconciliation(t):
    source_rows = [("ro_lines", line, line.ro_no) for line in t.ro_lines]
    for file, root in t.xml("ro_xml"):
        source_rows += [
            ("ro_xml", file, header.get("RoNo"))
            for header in root.findall("RepairOrder/RoRecord/Rogen")
        ]
    loaded_keys = {
        (x.dealer_code, x.ro_no.lstrip("0"))
        for x in t.ro_lines
        if x.ro_no and t.links("dms", x.dealer_code)
    }
    for key, rows in group_by(
        source_rows, lambda r: (r[0], r[1].dealer_code, r[1].landed_at.date())
    ).items():
        if ro_numbers := sorted_set((ro_no or "").lstrip("0") for _, _, ro_no in rows):
            missing = [
                ro_no for ro_no in ro_numbers if (key[1], ro_no) not in loaded_keys
            ]
            yield *key, len(ro_numbers), len(missing), missing


@model
def feed_schema_check(t):
    expected_cols = {
        "ro number",
        "open date",
        "total sale",
        "vin",
        "ro mileage",
        "new/used",
        "customer number",
        "last name",
    }
    expected_cols |= {"operation codes", "operation code descriptions"}
    for file in (file for file in t.files("ro_history") if file.body):
        header_line, *lines = text_lines(file.body)
        header = [lower(trim(name)) for name in split_fields(header_line, ",")]
        rows = [split_fields(line, ",") for line in lines if line]
        valid_rows = [fields for fields in rows if len(fields) == len(header)]
        populated_cols = {
            name
            for fields in valid_rows
            for name, value in zip(header, fields)
            if value
        }
        column_diffs = (
            set(header) - expected_cols,
            expected_cols - set(header),
            set(header) - populated_cols,
        )
        yield file.file_id, not column_diffs[0], len(valid_rows), len(rows) - len(
            valid_rows
        ), *map(sorted, column_diffs)


@model
def failed_message_replay(t):
    parsed_logs = [(log, (log.message or "").split("\t", 3)) for log in t.service_logs]
    lines = [
        (log.log_group, parts[2], parts[0], parts[3])
        for log, parts in parsed_logs
        if len(parts) == 4 and parts[2]
    ]
    failed = {line[:2] for line in lines if line[2] == "[ERROR]"}
    recovered = {}
    events = group_by(
        (
            line
            for line in lines
            if line[:2] in failed and line[3].startswith("Event: ")
        ),
        lambda x: x[:2],
    )
    for (log_group, execution_id), event_lines in events.items():
        for record in get_list(
            read_json(first(event_lines)[3].removeprefix("Event: ")), "Records"
        ):
            if get(record, "messageId"):
                recovered.setdefault((log_group, record["messageId"]), []).append(
                    (execution_id, get(record, "body"))
                )
    return [
        (*key, *attempts[-1], len({execution_id for execution_id, _ in attempts}))
        for key, attempts in recovered.items()
    ]


def parse_event(text):
    try:
        return read_json(text) or ast.literal_eval(text)
    except (SyntaxError, TypeError, ValueError):
        return None


@model
def failed_request_replay(t):
    parsed_logs = [(log, (log.message or "").split("\t", 3)) for log in t.api_logs]
    lines = [
        (log, *parts) for log, parts in parsed_logs if len(parts) == 4 and parts[2]
    ]
    for key, request_lines in group_by(
        lines, lambda line: (line[0].log_group, line[3])
    ).items():
        error_count = sum(line[1] == "[ERROR]" for line in request_lines)
        for log, *_, text in [
            line
            for line in request_lines
            if error_count and line[4].startswith("Event: ")
        ][:1]:
            event = parse_event(text.removeprefix("Event: "))
            host, path = (
                get(event, f"requestContext.{name}") for name in ("domainName", "path")
            )
            if (method := get(event, "httpMethod")) and host and path:
                request_fields = get(event, "headers.partner_id"), get(event, "body")
                yield *key, log.log_id, method, path, f"https://{host}{path}", *request_fields, error_count


@model
def credential_redaction(t):
    for log in t.service_logs:
        remaining = log.message or ""
        redacted = ""
        tag_count = 0
        while open_tag := re.search(
            r"<(wsse:Username|wsse:Password)(\s[^>]*)?>", remaining
        ):
            redacted = redacted + remaining[: open_tag.end()]
            remaining = remaining[open_tag.end() :]
            end = remaining.find(f"</{open_tag[1]}>")
            if end >= 0 and not open_tag[0].endswith("/>"):
                redacted = redacted + "******"
                remaining = remaining[end:]
                tag_count = tag_count + 1
        text, header_count = re.subn(
            r"(?<=Authorization: Basic )\S+", "******", redacted + remaining
        )
        yield log.log_id, log.message and text, tag_count + header_count


@model
def support_alert_stream(t):
    for log in t.service_logs:
        for alert in (log.message or "").split("[SUPPORT ALERT]")[1:2]:
            parts = alert.split("[CONTENT]")
            fields = parts if len(parts) == 2 else (alert, None)
            yield log.log_id, log.logged_at, f"{log.log_group}/{log.log_stream}", len(
                parts
            ) == 2, *map(trim, fields)


@model
def vehicle_sale_reconciliation(t):
    files = {file.file_id: file for file in t.landed_files}
    deals = [
        ("deal_records", deal, (get(last(deal.vehicles), "vin") or "").upper())
        for deal in t.deal_records
    ]
    xml_sales = [
        ("sale_xml", files[sale[0]], (sale[4] or "").upper())
        for sale in dms_formats.vehicle_sale_xml_format(t)
    ]
    loaded_keys = {
        (deal.dealer_code, vin)
        for _, deal, vin in deals
        if t.links("dms", deal.dealer_code)
    }
    for key, rows in group_by(
        deals + xml_sales, lambda r: (r[0], r[1].dealer_code, r[1].landed_at.date())
    ).items():
        for vin in sorted_set(vin for _, _, vin in rows):
            if (key[1], vin) not in loaded_keys:
                yield *key, vin
