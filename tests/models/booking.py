from datetime import UTC, datetime

from tests.models.basics import (
    TIME_ZONES,
    format_local_time,
    get_list,
    first,
    get,
    group_by,
    parse_to_utc,
    model,
    read_json,
    sorted_set,
    parse_iso_datetime,
)


@model
def booking_load(t):
    links = {link.link_id: link for link in t.active("booking")}
    for requests in group_by(
        t.booking_requests, lambda r: (r.link_id, r.appointment_ref)
    ).values():
        for index, request in enumerate(requests):
            if request.kind != "create":
                continue
            link = links.get(request.link_id)
            op_code_mappings = (link and link.op_codes) or []
            op_codes = [
                mapping["op_code"]
                for mapping in op_code_mappings
                if mapping
                and request.service_type is not None
                and mapping["service_type"] == request.service_type
            ]
            error_conditions = {
                "no_vehicle": not (
                    request.vin
                    or (request.model_year and request.make and request.model)
                ),
                "no_contact": not (request.email or request.phone),
                "no_dealer": not link,
                "bad_time_zone": link and link.time_zone not in TIME_ZONES,
                "no_op_code": not op_codes,
                "bad_timeslot": not parse_iso_datetime(request.timeslot),
            }
            if error := first(
                name for name, failed in error_conditions.items() if failed
            ):
                yield request.request_id, error, None, None, None
                continue
            later_requests = requests[index + 1 :] if request.appointment_ref else []
            rescheduled_slots = [
                r.timeslot
                for r in later_requests
                if r.kind == "reschedule" and parse_iso_datetime(r.timeslot)
            ]
            yield request.request_id, "booked", op_codes[0], parse_to_utc(
                [request.timeslot, *rescheduled_slots][-1], link.time_zone
            ), len(rescheduled_slots)


@model
def booking_reconcile(t):
    requests_by_id = {r.request_id: r for r in t.booking_requests}
    vendor_appointments = {}
    matched_keys = set()
    for file, document in t.json("vendor_appointments"):
        for appointment in get_list(document, "appointments"):
            if t.link("booking", file.dealer_code) and get(
                appointment, "appointment_id"
            ):
                vendor_appointments[file.dealer_code, appointment["appointment_id"]] = (
                    appointment
                )
    for request_id, outcome, _, slot, _ in booking_load(t):
        if outcome == "booked":
            request = requests_by_id[request_id]
            link = t.link_by_id(request.link_id)
            matched_keys.add(key := (link.dealer_code, request.appointment_ref))
            unmatched_state = (
                "stored",
                "Closed" if slot < datetime(2025, 4, 1, tzinfo=UTC) else "Lost",
            )
            state = (
                ("both", "Active") if key in vendor_appointments else unmatched_state
            )
            yield *key, request_id, *state, request.vin, request.service_type, format_local_time(
                slot, link.time_zone
            )
    for key in vendor_appointments.keys() - matched_keys:
        appointment, op_code_mappings = (
            vendor_appointments[key],
            t.link("booking", key[0]).op_codes or [],
        )
        op_code = get(first(get_list(appointment, "services")), "op_code")
        service_type = first(
            mapping["service_type"]
            for mapping in op_code_mappings
            if mapping and op_code is not None and mapping["op_code"] == op_code
        )
        yield *key, None, "vendor", "Active", get(
            appointment, "vin"
        ), service_type, get(appointment, "timeslot")


@model
def op_code_coverage_gaps(t):
    latest_file_by_dealer = {
        file.dealer_code: file for file in t.files("vendor_op_codes")
    }
    for link in t.active("booking"):
        configured_codes, file = sorted_set(
            get(mapping, "op_code") for mapping in link.op_codes or []
        ), latest_file_by_dealer.get(link.dealer_code)
        vendor_codes = get_list(read_json(file and file.body), "op_codes")
        if missing_codes := [
            code for code in configured_codes if code not in vendor_codes
        ]:
            gaps = ", ".join(missing_codes) if vendor_codes else None
            yield link.link_id, link.dealer_name, (
                "gaps" if vendor_codes else "unchecked"
            ), file and file.file_id, gaps


@model
def open_timeslots(t):
    def get_naive_datetime(node, path):
        timestamp = parse_iso_datetime(get(node, path))
        return timestamp and timestamp.replace(tzinfo=None)

    for file, search in t.json("vendor_slots"):
        start = get_naive_datetime(search, "start")
        end = get_naive_datetime(search, "end")
        if start and end and start < end and (end.date() - start.date()).days <= 6:
            for position, slot in enumerate(get_list(search, "slots"), 1):
                if (
                    slot_time := get_naive_datetime(slot, "at")
                ) and start <= slot_time <= end:
                    yield file.file_id, position, file.dealer_code, slot_time.isoformat(), get(
                        slot, "minutes", int
                    )


@model
def booking_search(t):
    requests_by_id = {r.request_id: r for r in t.booking_requests}
    sorted_bookings = sorted(
        (slot, request_id)
        for request_id, outcome, _, slot, _ in booking_load(t)
        if outcome == "booked"
    )
    for link_id, bookings in group_by(
        sorted_bookings, lambda booking: requests_by_id[booking[1]].link_id
    ).items():
        for index, (slot, request_id) in enumerate(bookings):
            request = requests_by_id[request_id]
            yield (
                *(
                    link_id,
                    request_id,
                    index // 20 + 1,
                    index % 20 + 1,
                    len(bookings),
                    "Active",
                    request.service_type,
                ),
                format_local_time(slot, t.link_by_id(link_id).time_zone),
                (request.first_name, request.last_name, request.email, request.phone),
                (request.vin, request.model_year, request.make, request.model),
            )
