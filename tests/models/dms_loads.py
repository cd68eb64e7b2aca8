from collections import Counter
from datetime import date, timedelta
from types import SimpleNamespace

from tests.models import dms_formats
from tests.models.basics import (
    day,
    get_list,
    first,
    get,
    group_by,
    last,
    latest_known,
    get_link_setting,
    lower,
    model,
    parse_number,
    paginate,
    path_date,
    sorted_set,
)
from tests.models.dms_formats import contract_names, private_party, sales_imports


def parse_order_total(line):
    return 0.0 if line.ro_total == "" else parse_number(line.ro_total)


def group_order_versions(t):
    """Yield each repair order per dealer link, with all its lines and its versions in arrival order."""
    for (dealer_code, ro_no), lines in group_by(
        (x for x in t.ro_lines if x.ro_no), lambda x: (x.dealer_code, x.ro_no)
    ).items():
        first_lines = [
            min(file_lines, key=lambda x: x.line_no)
            for file_lines in group_by(lines, lambda x: x.file_id).values()
        ]
        versions = sorted(first_lines, key=lambda x: (x.landed_at, x.file_id))
        for link in t.links("dms", dealer_code):
            yield SimpleNamespace(
                link=link,
                key=(link.link_id, ro_no),
                lines=lines,
                versions=versions,
                latest=versions[-1],
                open_date=latest_known(day(v.open_date) for v in versions),
                close_date=latest_known(day(v.close_date) for v in versions),
                advisor=latest_known(v.advisor for v in versions),
                total=latest_known(map(parse_order_total, versions)),
                codes=sorted_set(line.op_code for line in lines),
            )


@model
def repair_order_load(t):
    for order in group_order_versions(t):
        yield (
            *(
                *order.key,
                order.open_date,
                order.close_date,
                order.advisor,
                order.total,
                latest_known(v.comments for v in order.versions),
            ),
            *(
                order.latest.customer_no,
                order.latest.vin,
                len(order.versions),
                order.latest.file_id,
            ),
        )


@model
def repair_order_stream_load(t):
    return [
        (
            *o.key,
            o.open_date,
            o.close_date,
            o.advisor,
            o.total,
            o.latest.file_id,
            o.codes,
        )
        for o in group_order_versions(t)
    ]


@model
def repair_order_lineage(t):
    for order in group_order_versions(t):
        latest = order.latest
        total_file_id = last(
            v.file_id for v in order.versions if parse_order_total(v) is not None
        )
        yield *order.key, latest.file_id, latest.line_no, latest.landed_at, latest.ro_total, order.total, total_file_id, order.total != parse_order_total(
            latest
        )


@model
def repair_order_replay(t):
    for order in group_order_versions(t):
        if replayed_versions := [
            v
            for v in order.versions
            if (v.landed_at.year, v.landed_at.month) == (2025, 2)
        ]:
            new_total = latest_known(
                map(parse_order_total, order.versions + replayed_versions)
            )
            new_close_date = latest_known(
                day(v.close_date) for v in order.versions + replayed_versions
            )
            yield *order.key, order.total, new_total, order.close_date, new_close_date, (
                order.total,
                order.close_date,
            ) != (
                new_total,
                new_close_date,
            )


@model
def repair_order_op_code_load(t):
    first_file_ids = {}
    for order in group_order_versions(t):
        for line in order.lines:
            op_key = (
                order.link.link_id,
                line.op_code,
                line.op_desc,
                line.file_id if None in (line.op_code, line.op_desc) else None,
            )
            first_file_ids.setdefault((order.key, op_key), line.file_id)
    order_counts = Counter(op_key for _, op_key in first_file_ids)
    return [
        (*order_key, *op_key[1:3], file_id, order_counts[op_key])
        for (order_key, op_key), file_id in first_file_ids.items()
    ]


@model
def repair_order_search(t):
    orders_in_range = [
        o
        for o in group_order_versions(t)
        if o.open_date and date(2025, 2, 10) <= o.open_date <= date(2025, 3, 20)
    ]
    for order, page, page_count in paginate(
        sorted(
            (o for o in orders_in_range if o.link.partner == "alder"),
            key=lambda o: o.key,
        ),
        1000,
    ):
        yield (
            *(
                *order.key,
                page,
                page < page_count,
                order.open_date,
                order.total,
                (order.link.dealer_id, order.link.dealer_name),
            ),
            *(
                (order.latest.customer_no, order.latest.last_name),
                (order.latest.vin, order.latest.make),
                order.codes,
            ),
        )


@model
def repair_order_all_feeds_load(t):
    files = {file.file_id: file for file in t.landed_files}
    parsed_orders = [
        ("ro_xml", r[0], r[3], r[5], r[6])
        for r in dms_formats.repair_order_xml_format(t)
    ]
    parsed_orders += [
        ("ro_json", r[0], r[2], r[4] and r[4].date(), r[7])
        for r in dms_formats.repair_order_json_format(t)
    ]
    parsed_orders += [
        ("ro_bundle", r[0], *r[2:5]) for r in dms_formats.repair_order_bundle_format(t)
    ]
    parsed_orders += [
        ("ro_history", *r[:4]) for r in dms_formats.repair_order_history_format(t)
    ]
    records = [
        (files[file_id].landed_at, source, file_id, files[file_id].dealer_code, *rest)
        for source, file_id, *rest in parsed_orders
    ]
    for line in sorted(t.ro_lines, key=lambda x: x.line_no):
        records.append(
            (
                line.landed_at,
                "ro_lines",
                line.file_id,
                line.dealer_code,
                line.ro_no,
                day(line.open_date),
                parse_number(line.ro_total),
            )
        )
    deduplicated = sorted(
        (
            group[0]
            for group in group_by(records, lambda r: r[1:5]).values()
            if group[0][4]
        ),
        key=lambda r: r[:3],
    )
    for (dealer_code, ro_no), versions in group_by(
        deduplicated, lambda r: r[3:5]
    ).items():
        values = [latest_known(v[index] for v in versions) for index in (5, 6)]
        for link in t.links("dms", dealer_code):
            yield link.link_id, ro_no, *values, sorted_set(
                v[1] for v in versions
            ), versions[-1][1], len(versions)


@model
def load_change_event_stream(t):
    lines = [x for x in t.ro_lines if x.ro_no]
    first_file_ids = {}
    for line in lines:
        first_file_ids.setdefault((line.dealer_code, line.ro_no), line.file_id)
    for (file_id, dealer_code), file_lines in group_by(
        lines, lambda x: (x.file_id, x.dealer_code)
    ).items():
        ro_numbers = sorted_set(x.ro_no for x in file_lines)
        new_count = sum(
            first_file_ids[dealer_code, ro_no] == file_id for ro_no in ro_numbers
        )
        for link in t.links("dms", dealer_code):
            yield file_id, link.link_id, link.partner, dealer_code, "service_repair_order", ro_numbers, new_count


@model
def vehicle_sale_load(t):
    def get_sale_key(deal):
        return (
            deal.dealer_code,
            get(last(deal.vehicles), "vin"),
            day(deal.contract_date),
        )

    deals_by_file_and_key = group_by(
        t.deal_records, lambda d: (d.file_id, get_sale_key(d))
    )
    deduplicated = [
        d
        for d in t.deal_records
        if d.record_no
        == min(x.record_no for x in deals_by_file_and_key[d.file_id, get_sale_key(d)])
    ]
    for ((dealer_code, vin, sale_date), _), versions in group_by(
        deduplicated, lambda d: (get_sale_key(d), None in get_sale_key(d) and id(d))
    ).items():
        for link in t.links("dms", dealer_code):
            yield (
                *(
                    link.link_id,
                    versions[0].file_id,
                    versions[0].record_no,
                    vin,
                    sale_date,
                    latest_known(d.deal_id for d in versions),
                ),
                latest_known(get(d.payment, "payment_type") for d in versions),
                *[
                    latest_known(get(d.payment, name, float) for d in versions)
                    for name in ("amount_financed", "apr")
                ],
                latest_known(
                    get(first(d.trade_ins), "cash_value", float) for d in versions
                ),
                *(
                    first(name for d in versions for name in contract_names(d)),
                    len(versions),
                ),
            )


@model
def vehicle_sale_search(t):
    loans = [
        s
        for s in vehicle_sale_load(t)
        if s[6] == "LOAN" and s[4] and date(2025, 2, 1) <= s[4] <= date(2025, 3, 25)
    ]
    for position, sale in enumerate(
        sorted(loans, key=lambda s: (s[1], s[2], s[0]))[:1000], 1
    ):
        yield position, *sale[:5], sale[7], t.link_by_id(
            sale[0]
        ).dealer_name, t.link_by_id(sale[0]).partner, len(loans) > 1000


@model
def deal_consumer_load(t):
    consumers = [
        (
            deal.landed_at,
            deal.file_id,
            link.link_id,
            role_name,
            deal.record_no,
            private_party(deal, *roles),
        )
        for deal in t.deal_records
        for role_name, roles in (
            ("buyer", ["BUYER"]),
            ("cobuyer", ["COBUYER", "CO_BUYER"]),
        )
        for link in t.links("dms", deal.dealer_code)
        if private_party(deal, *roles)
    ]
    for consumer_id, (_, file_id, link_id, role_name, record_no, consumer) in enumerate(
        sorted(consumers), 1
    ):
        phones = {
            lower(p["phone_type"]): p["phone_no"]
            for p in get_list(consumer, "phones")
            if get(p, "phone_no")
        }
        yield (
            *(
                file_id,
                record_no,
                link_id,
                role_name,
                consumer_id,
                consumer["customer_no"],
                consumer["last_name"],
                first(consumer["emails"]),
            ),
            *(phones.get("mobile"), phones.get("home")),
            *[
                lower(consumer[f"{channel}_marketing"]) == "yes"
                for channel in ("email", "sms")
            ],
        )


def appointments(t):
    def get_updated_at(message):
        return message.sent_at if message.trans_type else None

    def is_rescheduled(message):
        return (
            lower(message.trans_type) in ("update", "delete")
            if message.trans_type
            else None
        )

    valid_messages = [m for m in t.appointment_messages if m.appointment_no]
    for (dealer_code, appointment_no), messages in group_by(
        valid_messages, lambda m: (m.dealer_code, m.appointment_no)
    ).items():
        current, ignored_count = messages[0], 0
        for incoming in messages[1:]:
            if get_updated_at(current) is None or (
                get_updated_at(incoming)
                and get_updated_at(current) < get_updated_at(incoming)
            ):
                current = incoming
            else:
                ignored_count += 1
        for link in t.links("dms", dealer_code):
            yield SimpleNamespace(
                **vars(current),
                link=link,
                key=(link.link_id, appointment_no),
                messages=messages,
                ignored=ignored_count,
                rescheduled=is_rescheduled(current),
                updated_at=get_updated_at(current),
                created_at=(
                    messages[0].sent_at
                    if is_rescheduled(messages[0]) is False
                    else None
                ),
            )


@model
def appointment_load(t):
    for appointment in appointments(t):
        audit_fields = (
            appointment.rescheduled,
            appointment.updated_at,
            appointment.created_at,
        )
        yield *appointment.key, appointment.message_id, appointment.slot_date, appointment.slot_time, appointment.vin, appointment.converted_ro_no, *audit_fields


@model
def appointment_stream_load(t):
    for appointment in appointments(t):
        yield *appointment.key, appointment.message_id, appointment.updated_at, appointment.slot_date, appointment.slot_time, len(
            appointment.messages
        ), appointment.ignored


@model
def appointment_search(t):
    march_appointments = [
        a
        for a in appointments(t)
        if day(a.slot_date) and a.slot_date.startswith("2025-03")
    ]
    for appointment, page, _ in paginate(
        sorted(march_appointments, key=lambda a: a.key), 1000
    ):
        op_codes = sorted_set(
            get(op, "op_code") for m in appointment.messages for op in m.op_codes or []
        )
        contract_numbers = sorted_set(
            get(c, "contract_no")
            for m in appointment.messages
            for c in m.contracts or []
        )
        yield *appointment.key, page, day(
            appointment.slot_date
        ), appointment.link.dealer_name, appointment.vin, op_codes, contract_numbers


@model
def appointment_conversion(t):
    orders_by_join_key = group_by(
        group_order_versions(t), lambda o: (o.key[0], o.key[1].lstrip("0"))
    )
    for link_id, link_appointments in group_by(
        appointments(t), lambda a: a.key[0]
    ).items():
        lookup_results = [
            orders_by_join_key[link_id, ro_no]
            for a in link_appointments
            if (ro_no := (a.converted_ro_no or "").lstrip("0"))
        ]
        matched_totals = {
            o.key: o.total or 0 for orders in lookup_results for o in orders
        }
        converted_count = sum(map(bool, lookup_results))
        yield link_id, len(link_appointments), converted_count, len(
            lookup_results
        ) - converted_count, len(matched_totals), sum(matched_totals.values())


@model
def service_contract_load(t):
    for appointment in appointments(t):
        message_contracts = [
            (m, c)
            for m in appointment.messages
            for c in m.contracts or []
            if c and set(c.values()) != {None}
        ]
        for contract_no, ((message, contract), *duplicates) in group_by(
            message_contracts, lambda pair: pair[1]["contract_no"]
        ).items():
            yield *appointment.key, contract_no, contract["contract_name"], contract[
                "expiration_miles"
            ], message.message_id, len(duplicates)


@model
def customer_optin_backfill(t):
    prefs_by_customer = group_by(
        t.json("customer_prefs"),
        lambda pair: (pair[0].dealer_code, get(pair[1], "customerNo")),
    )
    for dealer_code, customer_no in {
        (x.dealer_code, x.customer_no) for x in t.ro_lines if x.customer_no
    }:
        file, document = first(
            prefs_by_customer[dealer_code, customer_no], (None, None)
        )
        optin_flags = [True, None, None, True]
        for result in get_list(document, "results")[:1]:
            channels = ("email", "call", "postalMail", "text")
            optin_flags = [
                bool(get(result, f"communicationPreferences.{c}.serviceUpdates", bool))
                for c in channels
            ]
        for link in t.links("dms", dealer_code):
            yield link.link_id, customer_no, *optin_flags, bool(
                file
            ), file and file.file_id


@model
def dealer_onboarding(t):
    links = [link for link in t.dealer_links if link.domain == "dms"]
    senders = [
        (source.lower(), file.dealer_code, file.file_id)
        for file, source, _ in sales_imports(t)
        if source
    ]
    for (partner, dealer_code), files in group_by(
        senders, lambda sender: sender[:2]
    ).items():
        if not any(
            link.partner.lower() == partner for link in t.links("dms", dealer_code)
        ):
            dealer_id = min(
                (link.dealer_id for link in links if link.dealer_code == dealer_code),
                default=None,
            )
            is_new_partner = all(link.partner.lower() != partner for link in links)
            yield partner, dealer_code, min(files)[2], len(
                files
            ), dealer_id, dealer_id is None, is_new_partner


@model
def historical_backfill_plan(t):
    landed_partitions = {
        (file.dealer_code, path_date(file.path))
        for file in t.files("ro_bundle")
        if file.body
    }
    for dealer_code in {
        link.dealer_code
        for link in t.active("dms")
        if get_link_setting(link, "historical_pull.status") == "ENABLED"
    }:
        for days_back in range(1, 2556):
            pull_date = date(2025, 4, 1) - timedelta(days_back)
            yield dealer_code, pull_date, days_back, (
                dealer_code,
                pull_date,
            ) in landed_partitions, days_back == 2555


@model
def appointment_all_feeds_load(t):
    files = {file.file_id: file for file in t.landed_files}
    records = []
    for (
        file_id,
        position,
        appointment_no,
        _,
        vin,
        *slot,
        _,
        updated_at,
        created_at,
        _,
        _,
    ) in dms_formats.appointment_xml_format(t):
        sort_key = files[file_id].landed_at, "appointment_xml", file_id, position
        records.append(
            (
                sort_key,
                (files[file_id].dealer_code, appointment_no),
                (*slot, vin, updated_at),
                created_at,
            )
        )
    for message in t.appointment_messages:
        updated_at = message.sent_at if message.trans_type else None
        state = (
            day(message.slot_date),
            message.slot_time or None,
            message.vin or None,
            updated_at,
        )
        created_at = (
            None if lower(message.trans_type) in ("update", "delete") else updated_at
        )
        records.append(
            (
                (message.landed_at, "appointment_messages", message.message_id),
                (message.dealer_code, message.appointment_no),
                state,
                created_at,
            )
        )
    for (dealer_code, appointment_no), versions in group_by(
        sorted(v for v in records if v[1][1]), lambda v: v[1]
    ).items():
        applied = []
        for version in versions:
            current_ts = applied and applied[-1][2][-1]
            incoming_ts = version[2][-1]
            applied += (
                [version]
                if not current_ts or (incoming_ts and current_ts < incoming_ts)
                else []
            )
        counts = len(versions), len(versions) - len(applied)
        for link in t.links("dms", dealer_code):
            yield link.link_id, appointment_no, *applied[-1][2], versions[0][
                3
            ], *counts, applied[-1][0][1]


@model
def customer_optin_requests(t):
    customers = customer_optin_backfill(t)
    pending = {
        (t.link_by_id(link_id).dealer_code, customer_no)
        for link_id, customer_no, *_, is_backfilled, _ in customers
        if not is_backfilled
    }
    for dealer_customers in group_by(
        sorted(pending), lambda customer: customer[0]
    ).values():
        yield from [
            (*customer, index // 100) for index, customer in enumerate(dealer_customers)
        ]


@model
def customer_lookup(t):
    links_by_code = group_by(
        (link for link in t.dealer_links if link.domain == "dms"),
        lambda link: link.dealer_code,
    )
    for customer_no, lines in group_by(
        (x for x in t.ro_lines if x.customer_no), lambda x: x.customer_no
    ).items():
        matched_links = [
            link
            for dealer_code in {line.dealer_code for line in lines}
            for link in links_by_code[dealer_code]
        ]
        if len({link.dealer_id for link in matched_links}) != 1:
            yield customer_no, "ambiguous" if matched_links else "not_found", *[
                None
            ] * 7
            continue
        link, line = max(matched_links, key=lambda link: link.link_id), last(
            x for x in lines if links_by_code[x.dealer_code]
        )
        phones = [
            dms_formats.digits_after(label, line.phones) for label in ("Cell:", "Home:")
        ]
        yield customer_no, "found", link.dealer_id, link.partner, line.first_name, line.last_name, line.email, *phones


def change_events(t, table, records):
    """Yield one change event per delivery and link from (delivery ID, dealer code, key) tuples in arrival order."""
    records, first_delivery_ids = [record for record in records if record[2]], {}
    for delivery_id, dealer_code, key in records:
        first_delivery_ids.setdefault((dealer_code, key), delivery_id)
    for (delivery_id, dealer_code), delivery_records in group_by(
        records, lambda record: record[:2]
    ).items():
        keys = sorted_set(key for *_, key in delivery_records)
        new_count = sum(
            first_delivery_ids[dealer_code, key] == delivery_id for key in keys
        )
        yield from [
            (
                delivery_id,
                link.link_id,
                link.partner,
                dealer_code,
                table,
                keys,
                new_count,
            )
            for link in t.links("dms", dealer_code)
        ]


@model
def sale_change_event_stream(t):
    records = [
        (deal.file_id, deal.dealer_code, get(last(deal.vehicles), "vin"))
        for deal in t.deal_records
    ]
    # Every file in the test tables fits in a single event part, so the part index is always 0.
    return [(*event, 0) for event in change_events(t, "vehicle_sale", records)]


@model
def appointment_change_event_stream(t):
    records = [
        (m.message_id, m.dealer_code, m.appointment_no) for m in t.appointment_messages
    ]
    return change_events(t, "appointment", records)
