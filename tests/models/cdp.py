import json
from datetime import timedelta
from itertools import batched
from types import SimpleNamespace

from tests.models.basics import (
    format_local_time,
    parse_delimited,
    group_by,
    last,
    lower,
    model,
    runs_covering,
    trim,
)
from tests.models.dms_formats import digits_after

TRACKED_FIELDS = (
    """first_name last_name email phone email_optin sms_optin address_1 city zip
    crm_lead_id dms_consumer_id vendor_name""".split()
)


def validate_consumer_rows(t):
    accounts = {
        (x.dealer_code, x.account_id)
        for x in t.dealer_links
        if x.domain == "cdp" and x.account_id is not None
    }
    for r in t.consumer_rows:
        checks = {
            "unknown_product": r.product not in ("sales", "service"),
            "no_customer_id": not r.customer_id,
            "no_contact": not (r.phone or r.email),
            "unknown_dealer": (r.dealer_code, r.account_id) not in accounts,
        }
        yield r, [name for name, failed in checks.items() if failed]


def build_consumer_histories(t):
    """Return each consumer's valid rows, with the consumer's state before and after each row."""
    histories = {}
    for r in (r for r, errors in validate_consumer_rows(t) if not errors):
        history = histories.setdefault((r.dealer_code, r.product, r.customer_id), [])
        old = history[-1].new if history else None
        new = {name: getattr(r, name) or None for name in TRACKED_FIELDS}
        for flag in ("email_optin", "sms_optin"):
            new[flag] = lower(new[flag]) == "true" if new[flag] else old and old[flag]
        changed = [name for name in TRACKED_FIELDS if old and old[name] != new[name]]
        history.append(SimpleNamespace(row=r, old=old, new=new, changed=changed))
    return histories


@model
def consumer_stream_dead_letters(t):
    return [
        (r.file_id, r.line_no, r.dealer_code, r.customer_id, errors)
        for r, errors in validate_consumer_rows(t)
        if errors
    ]


@model
def consumer_load(t):
    columns = "first_name last_name phone email address_1 city zip crm_lead_id dms_consumer_id vendor_name".split()
    for key, history in build_consumer_histories(t).items():
        values = [
            history[-1].new[name] for name in (*columns, "email_optin", "sms_optin")
        ]
        yield *key, *values, history[0].row.landed_at, (
            history[-1].row.landed_at if history[1:] else None
        )


@model
def consumer_audit_log(t):
    def format_values(state, names):
        return [
            str(state[name]).lower() if isinstance(state[name], bool) else state[name]
            for name in names
        ]

    for key, history in build_consumer_histories(t).items():
        for entry in (entry for entry in history if entry.changed):
            values = format_values(entry.old, entry.changed), format_values(
                entry.new, entry.changed
            )
            yield entry.row.file_id, entry.row.line_no, *key, entry.row.landed_at, entry.changed, *values


@model
def pii_outbound_export(t):
    for (dealer_code, product, customer_id), history in build_consumer_histories(
        t
    ).items():
        for e in (e for e in history if e.changed or e.old is None):
            for run in set(
                runs_covering(e.row.landed_at, timedelta(days=1), timedelta(hours=24.5))
            ) - {e.row.landed_at}:
                v = last(x.new for x in history if x.row.landed_at < run) | {
                    name: e.new[name] for name in e.changed
                }
                address = {
                    "addressline1": v["address_1"],
                    "city": v["city"],
                    "zip": v["zip"],
                }
                address = {name: value for name, value in address.items() if value}
                pii = {
                    "fName": v["first_name"],
                    "lName": v["last_name"],
                    "email": v["email"],
                    "phone": v["phone"],
                }
                pii["address"] = address and json.dumps(
                    address, separators=(",", ":"), ensure_ascii=False
                )
                if bool(v["crm_lead_id"]) != bool(v["dms_consumer_id"]):
                    pii |= {
                        "crm_lead_id": v["crm_lead_id"],
                        "dms_contact_id": v["dms_consumer_id"],
                    }
                    pii |= {
                        "vendor_name": v["vendor_name"],
                        "application_name": "sales" if v["crm_lead_id"] else "service",
                    }
                for pii_type, value in pii.items():
                    if value:
                        yield run.date(), e.row.file_id, e.row.line_no, pii_type, value, dealer_code, f"{product}:{customer_id}"


@model
def consumer_file_batching(t):
    for file_id, rows in group_by(t.consumer_rows, lambda r: r.file_id).items():
        line_numbers = sorted(r.line_no for r in rows)
        for start in range(0, len(line_numbers), 1000):
            batch = line_numbers[start : start + 1000]
            yield file_id, start // 1000, batch[0], batch[-1], len(batch)


@model
def sales_consumer_enrichment(t):
    lead_keys = {
        (m.dealer_code, m.crm_lead_id) for m in t.lead_records if m.crm_lead_id
    }
    for r in (r for r in t.consumer_rows if r.product == "sales"):
        link = t.link("crm", r.dealer_code)
        if lower(r.vendor_name) != "unified_crm_layer":
            yield r.file_id, r.line_no, "untouched", r.vendor_name, r.crm_lead_id
        elif link and (r.dealer_code, r.crm_lead_id) in lead_keys:
            vendor = {"ibis": "IBIS", "ibis_mail": "IBIS", "heron": "HERON"}.get(
                link.partner, link.partner
            )
            yield r.file_id, r.line_no, "found", vendor, r.crm_lead_id
        else:
            yield r.file_id, r.line_no, "not_found", "", ""


@model
def service_consumer_enrichment(t):
    lines_by_customer = group_by(t.ro_lines, lambda line: line.customer_no)
    links_by_dealer = group_by(
        (link for link in t.dealer_links if link.domain == "dms"),
        lambda link: link.dealer_code,
    )
    for r in (r for r in t.consumer_rows if r.product == "service"):
        if lower(r.vendor_name) != "unified_dms_layer" or not r.dms_consumer_id:
            yield r.file_id, r.line_no, "untouched", r.vendor_name, r.dms_consumer_id
            continue
        lines = [
            x
            for x in lines_by_customer[r.dms_consumer_id]
            if not r.email or lower(x.email) == lower(r.email)
        ]
        lines = [
            x
            for x in lines
            if not r.phone
            or r.phone in [digits_after(k, x.phones) for k in ("Cell:", "Home:")]
        ]
        matched_links = [
            link
            for code in {x.dealer_code for x in lines}
            for link in links_by_dealer[code]
        ]
        if len({link.dealer_id for link in matched_links}) == 1:
            vendor = max(matched_links, key=lambda link: link.link_id).partner.upper()
            yield r.file_id, r.line_no, "found", vendor, r.dms_consumer_id
        else:
            yield r.file_id, r.line_no, (
                "ambiguous" if matched_links else "not_found"
            ), "", ""


@model
def identity_match_load(t):
    profiles = {}
    for file in t.files("match_result"):
        matches = [
            x
            for _, x in parse_delimited(file.body, "|^|")
            if x.get("match_result") == "1" and x.get("ext_consumer_id")
        ]
        for consumer_id, lines in group_by(
            matches, lambda line: line["ext_consumer_id"]
        ).items():
            _, _, created_at, _, file_count, has_conflict = profiles.get(
                (file.dealer_code, consumer_id), (0, 0, file.landed_at, 0, 0, False)
            )
            guids = [
                lines[0].get(name) or None for name in ("master_guid", "dealer_guid")
            ]
            has_conflict |= len({line.get("master_guid") for line in lines}) > 1
            profiles[file.dealer_code, consumer_id] = (
                *guids,
                created_at,
                file.file_id,
                file_count + 1,
                has_conflict,
            )
    return [(*key, *profile) for key, profile in profiles.items()]


def scored_profiles(t):
    defaults = {"sales": (None, None), "service": (None, None), "at": None}
    profiles = {
        row[:2]: defaults | {"created": row[4]} for row in identity_match_load(t)
    }
    for file in t.files("score_summary"):
        for _, line in parse_delimited(file.body, "|^|"):
            profile = profiles.get(
                (
                    file.dealer_code,
                    trim(line.get("ext_consumer_id", "").replace('"', "")),
                )
            )
            for product in (
                ("sales", "service")
                if profile and profile["created"] <= file.landed_at
                else ()
            ):
                score = line.get(f"{product}_decile")
                if score and score != profile[product][0]:
                    profile.update(
                        {product: (score, profile[product][0]), "at": file.landed_at}
                    )
    return profiles


@model
def score_update(t):
    return [
        (*key, *p["sales"], *p["service"], p["at"])
        for key, p in scored_profiles(t).items()
    ]


@model
def score_syndication(t):
    profiles = scored_profiles(t)
    for dealer_code, product, customer_id in build_consumer_histories(t):
        profile, link = profiles.get((dealer_code, f"{product}:{customer_id}")), t.link(
            "cdp", dealer_code
        )
        if profile and profile["at"] and link:
            scores = [
                profile[name][0] if name == product else None
                for name in ("sales", "service")
            ]
            for run in runs_covering(
                profile["at"], timedelta(minutes=5), timedelta(minutes=6)
            ):
                yield run, dealer_code, product, customer_id, link.account_id, *scores


@model
def privacy_request_handling(t):
    profiles = scored_profiles(t)
    for m in t.privacy_messages:
        if m.kind == "request" and m.request_type in ("delete", "optout"):
            key = (m.dealer_code, m.ext_consumer_id)
            outcome = "no_profile"
            if profile := profiles.get(key):
                modified_after_request = any(
                    time and time > (m.requested_at or m.landed_at)
                    for time in (profile["created"], profile["at"])
                )
                outcome = (
                    "kept"
                    if modified_after_request and m.request_type == "delete"
                    else "deleted"
                )
            if outcome == "deleted":
                del profiles[key]
            yield m.message_id, *key, m.request_type, outcome, outcome == "no_profile"


@model
def privacy_request_completion(t):
    latest_ids, requests = {}, {}
    for m in t.privacy_messages:
        key = (m.dealer_code, m.ext_consumer_id, m.request_type)
        if m.kind == "request":
            latest_ids[key], requests[m.message_id] = m.message_id, (
                0,
                None,
                False,
                None,
            )
        elif m.kind == "reply" and m.ext_consumer_id and key in latest_ids:
            reply_count = requests[latest_ids[key]][0] + 1
            requests[latest_ids[key]] = (
                reply_count,
                m.message_id,
                bool(m.completed),
                m.landed_at if m.completed else None,
            )
    return [(message_id, *state) for message_id, state in requests.items()]


@model
def privacy_response_export(t):
    latest_ids = {}
    for m in t.privacy_messages:
        key = (m.dealer_code, m.ext_consumer_id, m.request_type)
        if m.kind == "request":
            latest_ids[key] = m.message_id
        elif m.kind == "reply" and m.ext_consumer_id and key in latest_ids:
            yield m.message_id, latest_ids[key], *key, (
                "1" if m.completed else "0"
            ), f"{format_local_time(m.landed_at)}Z"


@model
def score_summary_batching(t):
    for file in (
        file for file in t.files("score_summary") if t.link("cdp", file.dealer_code)
    ):
        lines = parse_delimited(file.body, "|^|")
        line_numbers = [
            line_no
            for line_no, line in lines
            if trim(line.get("ext_consumer_id", "").replace('"', ""))
        ]
        for batch_no, batch in enumerate(batched(line_numbers, 1000)):
            yield file.file_id, batch_no, batch[0], batch[-1], len(batch)
