import json
import re
from datetime import UTC, datetime, timedelta

from tests.models.basics import (
    NUMERIC_TYPES,
    format_local_time,
    get_list,
    first,
    from_millis,
    get,
    group_by,
    parse_to_utc,
    last,
    get_link_setting,
    lower,
    model,
    paginate,
    read_json,
    trim,
)

POLL_INTERVAL = timedelta(minutes=10)


def find_or_first(items, predicate):
    return first((item for item in items if predicate(item)), first(items))


def vins(vehicles):
    return [vehicle["vin"] for vehicle in vehicles or [] if get(vehicle, "vin")]


def lead_key(message):
    return message.dealer_code, message.crm_lead_id


def leads(t):
    return {
        key: messages[0]
        for key, messages in group_by(t.lead_records, lead_key).items()
        if key[1]
    }


def changes(t, *kinds):
    parsed = [
        (message, read_json(message.payload))
        for message in t.lead_changes
        if message.kind in kinds
    ]
    return [(message, payload) for message, payload in parsed if payload is not None]


def leads_with_changes(t, *kinds):
    by_lead = group_by(changes(t, *kinds), lambda pair: lead_key(pair[0]))
    return [
        (lead, [p for m, p in by_lead[key] if m.landed_at >= lead.landed_at])
        for key, lead in leads(t).items()
    ]


def extract_supplied_fields(payload, **types):
    return {
        n: payload[n]
        for n, dtype in types.items()
        if n in payload and type(payload[n]) in (dtype, type(None))
    }


def parse_polled_leads(file, elements, since):
    for position, e in enumerate(elements, 1):
        try:
            lead_time = datetime.strptime(
                get(e, "dateCreated") or "", "%B, %d %Y %H:%M:%S"
            ).replace(tzinfo=UTC)
        except ValueError:
            continue
        email = get(first(get_list(e, "customer.emails")), "address") or None
        origin = get(e, "source.source")
        phones, preferred_types = get_list(e, "customer.phoneNumbers"), (
            "mobile",
            "cell",
            "main",
        )
        phone = get(
            find_or_first(
                phones,
                lambda p: lower(get(p, "type")) in preferred_types and get(p, "number"),
            ),
            "number",
        )
        address = find_or_first(
            get_list(e, "customer.addresses"), lambda a: lower(get(a, "type")) == "main"
        )
        if (
            lead_time >= since
            and origin in ("Internet", "Third Party")
            and (email or phone)
        ):
            yield (
                *(
                    file.file_id,
                    position,
                    get(e, "leadID") or None,
                    get(e, "customer.userID") or None,
                    lead_time,
                ),
                *(
                    origin.upper(),
                    get(e, "provider") or get(e, "manufacturer") or None,
                    email,
                    phone or None,
                ),
                *(
                    get(address, "city") or None,
                    get(e, "customer.allowed.email", bool) is not False,
                ),
                vins(get_list(e, "vehiclesOfInterest")),
            )


@model
def lead_json_format(t):
    for file, elements in t.json("lead_json", list):
        yield from parse_polled_leads(file, elements, file.landed_at - POLL_INTERVAL)


@model
def lead_xml_format(t):
    for file, root in t.xml("lead_xml"):
        link = t.link("crm", file.dealer_code)
        p = {e.tag: e.text or "" for e in root.findall("Prospect/*")}
        if (
            not link
            or p.get("IsCiLead") == "false"
            or p.get("ProspectType") != "Internet"
        ):
            continue
        status = p.get("ProspectStatusType") or None
        salesperson = p.get("PrimarySalesPerson")
        time_match = re.search(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", p.get("InsertedBy", "")
        )
        notes = [note.text or "" for note in root.findall("Prospect/ProspectNote")]
        names = salesperson and (
            salesperson.split(",")[::-1]
            if salesperson.count(",") == 1
            else [salesperson.replace(",", ""), ""]
        )
        yield (
            *(
                file.file_id,
                p.get("ProspectId") or None,
                root.findtext("DesiredVehicle/Vin") or None,
                status,
            ),
            get((get_link_setting(link, "status_map", dict) or {}).get(status), ""),
            *(
                time_match[0] if time_match else format_local_time(file.landed_at),
                not time_match,
            ),
            (find_or_first(notes, lambda note: "Best Time" not in note) or "")[:5000],
            *map(trim, names or [None, None]),
        )


@model
def lead_versioned_format(t):
    for file, elements in t.json("lead_api", list):
        is_v3 = get_link_setting(t.link("crm", file.dealer_code), "api_version") == "v3"
        for position, e in enumerate(elements, 1):
            salesperson_id = get(
                find_or_first(
                    get_list(e, "assignees"), lambda a: get(a, "isPrimary", bool)
                ),
                "arcId" if is_v3 else "id",
            )
            contact = first(get_list(e, "customers" if is_v3 else "contacts"))
            if is_v3:
                email = get(
                    find_or_first(
                        get_list(contact, "emails"),
                        lambda x: get(x, "emailType") == "PRIMARY",
                    ),
                    "emailId",
                )
                phone = get(
                    find_or_first(
                        get_list(contact, "phones"), lambda x: get(x, "type") == "CELL"
                    ),
                    "number",
                )
            else:
                email = get(
                    find_or_first(
                        get_list(contact, "emailCommunications"),
                        lambda x: get(x, "preferred", bool),
                    ),
                    "email",
                )
                phones = get_list(contact, "phoneCommunications")
                preferred_phone = find_or_first(
                    phones,
                    lambda x: get(x, "preferred", bool)
                    and get(x, "phoneType") == "MOBILE",
                )
                phone = get(preferred_phone, "completeNumber")
            origin, last_name = (get(e, "source.sourceType") or "").upper(), get(
                contact, "lastName" if is_v3 else "name.lastName"
            )
            if origin in ("INTERNET", "OEM") and (email or phone):
                yield (
                    *(
                        file.file_id,
                        position,
                        "v3" if is_v3 else "v4",
                        get(e, "id") or None,
                    ),
                    *(
                        from_millis(get(e, "createdTime", NUMERIC_TYPES))
                        or file.landed_at,
                        origin,
                    ),
                    *[
                        value or None
                        for value in (last_name, email, phone, salesperson_id)
                    ],
                )


@model
def lead_reference_join(t):
    for file, bundle in t.json("lead_bundle"):

        def resolve_reference(collection, join_key, reference):
            return [
                item
                for item in get_list(bundle, collection)
                if reference and get(item, join_key) == reference
            ]

        for position, lead in enumerate(get_list(bundle, "leads"), 1):
            lead_time = parse_to_utc(get(lead, "createdAt"))
            if (
                lead_time
                and file.landed_at - POLL_INTERVAL <= lead_time <= file.landed_at
            ):
                contact = first(
                    resolve_reference("contacts", "contactId", get(lead, "buyerRef"))
                )
                vehicle = first(
                    resolve_reference(
                        "vehicles",
                        "vehicleId",
                        get(first(get_list(lead, "vehicleRefs")), ""),
                    )
                )
                links = resolve_reference("links", "href", get(lead, "notesLink"))
                yield (
                    *(file.file_id, position, get(lead, "id") or None, lead_time),
                    *(get(contact, "lastName") or None, get(contact, "email") or None),
                    contact
                    and not (
                        get(contact, "unsubscribedAll")
                        or get(contact, "unsubscribedEmail")
                    ),
                    *(
                        get(vehicle, "vin") or None,
                        [get(n, "") for x in links for n in get_list(x, "notes")]
                        or None,
                    ),
                )


def typed(items, kind, field):
    return get(first(item for item in items if get(item, "Type") == kind), field)


@model
def market_lead_format(t):
    for file, e in t.json("market_lead"):
        phones = get_list(e, "Prospect.PhoneNumbers")
        name = get(e, "Prospect.Name") or ""
        phone = (
            typed(phones, "Home", "Number") or typed(phones, "Mobile", "Number") or None
        )
        if phone or get(e, "Prospect.Email"):
            yield (
                *(
                    file.file_id,
                    get(e, "Identifier") or None,
                    parse_to_utc(get(e, "CreatedUtc")),
                ),
                *(name.split() if len(name.split()) == 2 else (name or None, None)),
                *(get(e, "Prospect.Email") or None, phone),
                typed(get_list(e, "Item.Identification"), "StockNumber", "Value")
                or None,
                {"New": "New", "Showroom": "New", "Used": "Used"}.get(
                    get(e, "Item.ListingType")
                ),
                get(last(get_list(e, "Item.PriceList")), "Amount", NUMERIC_TYPES)
                or None,
            )


def match_enquiries(t):
    """Yield each enquiry with its dealer's messages and the highest-priority match type per matching consumer."""
    by_dealer = group_by(
        (m for m in t.lead_records if m.crm_consumer_id), lambda m: m.dealer_code
    )
    for file, e in t.json("market_lead"):
        first_name, *last_name_parts = lower(get(e, "Prospect.Name")).split() or [""]
        phones = [p for p in get_list(e, "Prospect.PhoneNumbers") if get(p, "Number")]
        numbers = [
            first(p["Number"] for p in phones if lower(get(p, "Type")) == kind)
            for kind in ("mobile", "home")
        ]
        contacts = [get(e, "Prospect.Email"), *numbers]
        matches = {}
        for m in by_dealer[file.dealer_code]:
            if last_name_parts and (lower(m.first_name), lower(m.last_name)) == (
                first_name,
                " ".join(last_name_parts),
            ):
                for rank, (incoming, existing) in enumerate(
                    zip(contacts, (m.email, m.phone, m.home_phone))
                ):
                    if incoming and lower(incoming) == lower(existing):
                        matches[m.crm_consumer_id] = min(
                            rank, matches.get(m.crm_consumer_id, rank)
                        )
        yield file, e, by_dealer[file.dealer_code], matches


@model
def market_lead_person_match(t):
    for file, _, _, matches in match_enquiries(t):
        yield from [
            (file.file_id, consumer_id, ("email", "mobile", "home")[rank], len(matches))
            for consumer_id, rank in matches.items()
        ]


@model
def market_lead_vehicle_match(t):
    for file, e, messages, matches in match_enquiries(t):
        stock_no = get(
            first(
                x
                for x in get_list(e, "Item.Identification")
                if lower(get(x, "Type")) == "stocknumber"
            ),
            "Value",
        )
        make_model = get(e, "Item.Make"), get(e, "Item.Model")
        for m in (m for m in messages if m.crm_consumer_id in matches):
            vehicle = first(m.vehicles)
            is_stock_match = stock_no and get(vehicle, "stock_no") == stock_no
            if is_stock_match or (
                all(make_model)
                and make_model == (get(vehicle, "make"), get(vehicle, "model"))
            ):
                yield file.file_id, (
                    "stock" if is_stock_match else "model"
                ), m.message_id, m.crm_lead_id, m.lead_status
                break
        else:
            yield file.file_id, (
                "no_vehicle" if matches else "no_person"
            ), None, None, None


@model
def crm_consumer_upsert(t):
    valid_messages = [
        m
        for m in t.lead_records
        if (m.email or m.phone) and t.link("crm", m.dealer_code)
    ]
    for (dealer_code, _), msgs in group_by(
        valid_messages, lambda m: (m.dealer_code, m.crm_consumer_id or m.message_id)
    ).items():
        text_fields = "first_name last_name email phone city postal_code".split()
        yield (
            *(
                msgs[0].message_id,
                t.link("crm", dealer_code).link_id,
                msgs[0].crm_consumer_id or None,
                len(msgs),
            ),
            *[
                last(getattr(m, name) for m in msgs if getattr(m, name))
                for name in text_fields
            ],
            *(msgs[-1].email_optin is not False, msgs[-1].sms_optin is not False),
        )


@model
def lead_load(t):
    inserted = {}
    for m in t.lead_records:
        link = t.link("crm", m.dealer_code)
        row_prefix = (m.message_id, link and link.link_id)
        key = (m.dealer_code, m.crm_consumer_id, m.crm_lead_id)
        if m.origin not in ("Internet", "Third Party"):
            yield *row_prefix, "wrong_origin", None, None
        elif not (m.email or m.phone):
            yield *row_prefix, "no_contact", None, None
        elif not link:
            yield *row_prefix, "no_dealer", None, None
        elif all(key[1:]) and key in inserted:
            yield *row_prefix, "conflict", inserted[key], None
        else:
            inserted[key] = m.message_id
            lead_time = (
                m.landed_at
                if m.lead_time is None
                else parse_to_utc(m.lead_time, link.time_zone or "UTC")
            )
            yield *row_prefix, "inserted", None, lead_time


@model
def lead_duplicate_screen(t):
    eligible = [
        m
        for m in t.lead_records
        if m.origin == "Internet" and m.crm_consumer_id and (m.email or m.phone)
    ]
    for messages in group_by(eligible, lambda m: m.dealer_code).values():
        accepted = []
        for m in messages:
            vin = get(first(m.vehicles), "vin")
            id_matches = [
                a for a in accepted if m.crm_lead_id and a.crm_lead_id == m.crm_lead_id
            ]
            recent = [
                a for a in accepted if m.landed_at - a.landed_at <= timedelta(hours=720)
            ]
            duplicates = [
                a
                for alias in [m.crm_consumer_id, *(m.merged_ids or [])]
                for a in recent
                if a.crm_consumer_id == alias
            ]
            duplicates = [a for a in duplicates if not vin or vin in vins(a.vehicles)]
            if id_matches or duplicates:
                yield m.message_id, "known" if id_matches else "duplicate", (
                    id_matches or duplicates
                )[0].message_id
            else:
                accepted.append(m)
                yield m.message_id, "accepted", None


@model
def consumer_alias_groups(t):
    for dealer_code, messages in group_by(
        (m for m in t.lead_records if m.crm_consumer_id), lambda m: m.dealer_code
    ).items():
        groups = []
        for m in messages:
            ids = {m.crm_consumer_id, *filter(None, m.merged_ids or [])}
            groups = [g for g in groups if not g & ids] + [
                ids.union(*[g for g in groups if g & ids])
            ]
        for group in groups:
            lead_ids = {
                m.crm_lead_id
                for m in messages
                if m.crm_lead_id and m.crm_consumer_id in group
            }
            yield from [
                (dealer_code, consumer_id, min(group), len(group), len(lead_ids))
                for consumer_id in group
            ]


@model
def lead_update_screen(t):
    leads_by_key = leads(t)
    ignored_keys = {
        lead_key(m) for m in t.lead_records if m.crm_lead_id and m.origin != "Internet"
    }
    for c in t.lead_changes:
        lead = leads_by_key.get(lead_key(c))
        if not t.link("crm", c.dealer_code):
            yield c.message_id, "no_dealer", None
        elif read_json(c.payload) is None:
            yield c.message_id, "unreadable", None
        elif lead_key(c) in ignored_keys or not lead:
            yield c.message_id, "ignored" if lead else "unknown", None
        else:
            yield c.message_id, (
                "early" if lead.landed_at > c.landed_at else "ready"
            ), lead.message_id


@model
def lead_update_apply(t):
    def filter_metadata(metadata):
        return extract_supplied_fields(
            metadata or {}, **dict.fromkeys(metadata or {}, str)
        )

    consumer_keys = {(m.dealer_code, m.crm_consumer_id) for m in t.lead_records}
    for lead, payloads in leads_with_changes(t, "lead"):
        text_fields = {
            name: getattr(lead, name)
            for name in ("lead_status", "lead_source", "lead_comment")
        }
        consumer_id, metadata, all_vins, rejected_count = (
            lead.crm_consumer_id,
            filter_metadata(read_json(lead.metadata)),
            vins(lead.vehicles),
            0,
        )
        for p in payloads:
            if (
                get(p, "crm_consumer_id")
                and (lead.dealer_code, p["crm_consumer_id"]) not in consumer_keys
            ):
                rejected_count += 1
                continue
            consumer_id = get(p, "crm_consumer_id") or consumer_id
            text_fields |= extract_supplied_fields(p, **dict.fromkeys(text_fields, str))
            metadata |= filter_metadata(get(p, "metadata", dict))
            all_vins += vins(get_list(p, "vehicles"))
        counts = len(payloads) - rejected_count, rejected_count
        yield *lead_key(lead), consumer_id, *text_fields.values(), sorted(
            metadata.items()
        ), all_vins, *counts


def salespeople_by_id(people):
    with_ids = [p for p in people or [] if get(p, "salesperson_id")]
    return {
        p["salesperson_id"]: (get(p, "name"), bool(get(p, "is_primary", bool)))
        for p in with_ids
    }


@model
def lead_salesperson_sync(t):
    by_lead = group_by(
        changes(t, "salespersons", "primary"), lambda pair: lead_key(pair[0])
    )
    for key, lead in leads(t).items():
        assignees = salespeople_by_id(lead.salespersons)
        for change, p in by_lead[key]:
            if change.landed_at < lead.landed_at:
                continue
            if change.kind == "salespersons":
                assignees = salespeople_by_id(get_list(p, "salespersons")) or assignees
            elif salesperson_id := get(p, "salesperson_id"):
                assignees = (assignees if salesperson_id in assignees else {}) | {
                    salesperson_id: (get(p, "name"), True)
                }
        yield from [
            (*key, salesperson_id, *assignment)
            for salesperson_id, assignment in assignees.items()
        ]


@model
def crm_consumer_patch(t):
    types = {"last_name": str, "email": str, "phone": str, "sms_optin": bool}
    leads_by_key = leads(t)
    consumers = {}
    for m in t.lead_records:
        if m.crm_consumer_id:
            consumers.setdefault(
                (m.dealer_code, m.crm_consumer_id),
                {n: getattr(m, n) for n in types} | {"patches": 0},
            )
    for c, payload in changes(t, "consumer"):
        lead = leads_by_key.get(lead_key(c))
        if (
            lead
            and lead.crm_consumer_id
            and lead.landed_at <= c.landed_at
            and t.link("crm", c.dealer_code)
        ):
            consumer = consumers[c.dealer_code, lead.crm_consumer_id]
            consumer.update(
                extract_supplied_fields(payload, **types),
                patches=consumer["patches"] + 1,
            )
    return [(*key, *consumer.values()) for key, consumer in consumers.items()]


@model
def lead_activity_load(t):
    leads_by_key = leads(t)
    receipts = {
        (m.dealer_code, get(p, "activity_ref")): get(p, "crm_activity_id")
        for m, p in changes(t, "receipt")
    }
    for m in (m for m in t.lead_changes if m.kind == "activity"):
        p, lead = read_json(m.payload), leads_by_key.get(lead_key(m))
        activity_type = lower(get(p, "activity_type")) or None
        due_at = parse_to_utc(get(p, "due_at"))
        ref = get(p, "activity_ref")
        checks = {
            "unreadable": p is None,
            "unknown_type": activity_type
            not in ("note", "appointment", "phone_call_task", "outbound_call"),
            "missing_notes": activity_type == "note" and not get(p, "notes"),
            "missing_due": activity_type in ("appointment", "phone_call_task")
            and not due_at,
            "unknown_lead": not lead or lead.landed_at > m.landed_at,
            "no_dealer": not t.link("crm", m.dealer_code),
        }
        outcome = first((name for name, failed in checks.items() if failed), "created")
        crm_activity_id = (
            receipts.get((m.dealer_code, ref)) if ref and outcome == "created" else None
        )
        yield m.message_id, outcome, activity_type, due_at, crm_activity_id


@model
def activity_event_stream(t):
    for m, p in changes(t, "activity"):
        if link := t.link("crm", m.dealer_code):
            yield (
                *(
                    m.message_id,
                    link.link_id,
                    link.partner,
                    get_link_setting(link, "oem_partner.name") or None,
                ),
                *(m.crm_lead_id, lower(get(p, "activity_type")) or None),
                format_local_time(
                    parse_to_utc(get(p, "due_at")), link.time_zone or "UTC"
                ),
            )


def linked_leads(t):
    return [
        (lead, t.link("crm", lead.dealer_code))
        for lead in leads(t).values()
        if t.link("crm", lead.dealer_code)
    ]


def adf_values(lead, link):
    """Return a lead's values keyed by their XPath in the ADF document."""
    vehicle_fields = {
        "year": "model_year",
        "make": "make",
        "model": "model",
        "vin": "vin",
        "stock": "stock_no",
    }
    contact = {
        "name[@part='first']": lead.first_name,
        "name[@part='last']": lead.last_name,
        "email": lead.email,
        "phone": lead.phone,
        "address/city": lead.city,
        "address/postalcode": lead.postal_code,
    }
    return {
        "id": lead.crm_lead_id,
        "requestdate": format_local_time(lead.landed_at) + "Z",
        **{
            f"vehicle/{tag}": get(first(lead.vehicles), name)
            for tag, name in vehicle_fields.items()
        },
        **{f"customer/contact/{path}": value for path, value in contact.items()},
        "customer/comments": lead.lead_comment,
        "vendor/contact/name": link.dealer_name,
    }


@model
def lead_adf_export(t):
    for lead, link in linked_leads(t):
        values = adf_values(lead, link)
        yield lead.message_id, link.link_id, values["requestdate"], sum(
            map(bool, values.values())
        )


@model
def lead_brand_adf_export(t):
    for m, link in linked_leads(t):
        brand = get_link_setting(link, "oem_partner.name")
        v = first(m.vehicles)
        digits = re.sub("[^0-9]", "", m.phone or "")
        if default_name := {"Avrelle": "Anonymous", "Brontac": "Not Available"}.get(
            brand
        ):
            yield (
                *(
                    m.message_id,
                    brand,
                    m.first_name or default_name,
                    m.last_name or default_name,
                    m.postal_code or "00000",
                ),
                *(
                    m.email or "",
                    digits[-10:] if len(digits) >= 10 else "",
                    get(v, "make") or brand,
                ),
                *(
                    get(v, "model") or "Any/All",
                    get(v, "model_year") or "2025",
                    get(v, "vin") or "",
                ),
            )


@model
def lead_webhook_payloads(t):
    for m, link in linked_leads(t):
        yield (
            *(m.message_id, link.dealer_id, format_local_time(m.landed_at)),
            *[
                text or ""
                for text in (m.lead_status, m.origin, m.first_name, m.last_name)
            ],
            (m.crm_lead_id, [("Cell", m.phone or "")], [m.email or ""]),
            [
                get(first(m.vehicles), name) or ""
                for name in ("vin", "model_year", "make", "model")
            ],
        )


@model
def lead_search(t):
    march_leads = [
        pair
        for pair in leads_with_changes(t, "lead")
        if pair[0].landed_at.strftime("%Y-%m") == "2025-03"
    ]
    for dealer_code, results in group_by(
        march_leads, lambda pair: pair[0].dealer_code
    ).items():
        if t.link("crm", dealer_code) and t.link("crm", dealer_code).partner == "heron":
            for (lead, payloads), page, count in paginate(results[::-1], 20):
                added_vins = [
                    vin
                    for p in reversed(payloads)
                    for vin in vins(get_list(p, "vehicles"))
                ]
                yield *lead_key(lead), lead.message_id, page, len(
                    results
                ), count, added_vins + vins(lead.vehicles)


@model
def lead_lookup(t):
    messages = group_by(t.lead_records, lead_key)
    activities = group_by(changes(t, "activity"), lambda x: lead_key(x[0]))
    for key in {lead_key(m) for m in t.lead_records + t.lead_changes if m.crm_lead_id}:
        if (
            not messages[key]
            or len({m.crm_consumer_id for m in messages[key] if m.crm_consumer_id}) > 1
        ):
            yield *key, (
                "ambiguous" if messages[key] else "not_found"
            ), None, None, None, None
            continue
        lead = messages[key][0]
        assignees = sorted(
            (p for p in lead.salespersons or [] if get(p, "salesperson_id")),
            key=lambda p: bool(p["is_primary"]),
        )
        refs = [
            p["activity_ref"]
            for _, p in reversed(activities[key])
            if get(p, "activity_ref")
        ]
        yield *key, "found", lead.message_id, lead.lead_status, [
            p["salesperson_id"] for p in assignees
        ], refs


@model
def lead_stream_dedupe(t):
    last_emitted_at = {}
    for m in t.lead_records:
        previous_time = last_emitted_at.get(m.crm_consumer_id)
        if m.crm_consumer_id and not (
            previous_time and m.landed_at - previous_time < timedelta(seconds=300)
        ):
            last_emitted_at[m.crm_consumer_id] = m.landed_at
            yield m.message_id, m.dealer_code, m.crm_consumer_id, m.crm_lead_id, m.landed_at


def posted_leads(t):
    """Yield valid leads from the two push-based partner feeds, where IDs and numbers may have any JSON type."""

    def get_text(node, name):
        value = node.get(name)
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        ) or None

    for file, e in t.json("lead_flat"):
        phone = (
            re.sub(
                "[^0-9]", "", get_text(e, "cellPhone") or get_text(e, "homePhone") or ""
            )
            or None
        )
        if get_text(e, "leadType") == "Internet" and (get_text(e, "email") or phone):
            lead_time = parse_to_utc(get_text(e, "date")) or file.landed_at
            yield get_text(
                e, "id"
            ), "lead_flat", file.file_id, None, lead_time, get_text(
                e, "email"
            ), phone, get_text(
                e, "vin"
            )
    for file, e in t.json("lead_detail"):
        email = (
            get(
                find_or_first(get_list(e, "emails"), lambda x: get(x, "valid", bool)),
                "address",
            )
            or None
        )
        phone = get(
            find_or_first(
                get_list(e, "phones"),
                lambda x: get(x, "valid", bool) and get(x, "type") == "mobile",
            ),
            "number",
        )
        vin = (
            get(
                last(v for v in get_list(e, "vehicles") if get(v, "type") == "wanted"),
                "vin",
            )
            or None
        )
        if email or phone:
            lead_time = parse_to_utc(get(e, "created_at")) or file.landed_at
            yield get_text(
                e, "id"
            ), "lead_detail", file.file_id, None, lead_time, email, phone or None, vin


@model
def lead_all_feeds_load(t):
    files = {file.file_id: file for file in t.landed_files}
    parsed_leads = [
        (r[2], "lead_json", *r[:2], r[4], r[7], r[8], first(r[11]))
        for r in lead_json_format(t)
    ]
    parsed_leads += [
        (r[3], "lead_api", *r[:2], r[4], r[7], r[8], None)
        for r in lead_versioned_format(t)
    ]
    parsed_leads += [
        (r[2], "lead_bundle", *r[:2], r[3], r[5], None, r[7])
        for r in lead_reference_join(t)
    ]
    parsed_leads += [
        (r[1], "market_lead", r[0], None, r[2], r[5], r[6], None)
        for r in market_lead_format(t)
    ]
    for file_id, lead_id, vin, _, _, lead_time, is_time_imputed, *_ in lead_xml_format(
        t
    ):
        time_zone = t.link("crm", files[file_id].dealer_code).time_zone or "UTC"
        lead_time = (
            files[file_id].landed_at
            if is_time_imputed
            else parse_to_utc(lead_time, time_zone)
        )
        parsed_leads.append(
            (lead_id, "lead_xml", file_id, None, lead_time, None, None, vin)
        )
    deduplicated = {}
    files_by_key = {
        (file.feed, file.file_id): file for file in t.landed_files + t.partner_files
    }
    for lead in sorted(
        [*parsed_leads, *posted_leads(t)],
        key=lambda r: (files_by_key[r[1:3]].landed_at, *r[1:4]),
    ):
        if link := t.link("crm", files_by_key[lead[1:3]].dealer_code):
            deduplicated.setdefault(
                (link.link_id, lead[0] or lead[1:4]), (link.link_id, *lead)
            )
    return deduplicated.values()


def created_activities(t):
    created = {row[0]: row for row in lead_activity_load(t) if row[1] == "created"}
    return [
        (m, p, *created[m.message_id][2:4])
        for m, p in changes(t, "activity")
        if m.message_id in created
    ]


@model
def lead_activity_search(t):
    for key, activities in group_by(
        created_activities(t), lambda a: lead_key(a[0])
    ).items():
        time_zone = t.link("crm", key[0]).time_zone or "UTC"
        for index, (m, payload, activity_type, due_at) in enumerate(
            reversed(activities)
        ):
            pagination = index // 20 + 1, index % 20 + 1, len(activities)
            yield *key, m.message_id, *pagination, activity_type, get(
                payload, "notes"
            ), format_local_time(due_at, time_zone)


@model
def appointment_adf_export(t):
    for m, _, activity_type, due_at in created_activities(t):
        if activity_type == "appointment":
            local_time = datetime.fromisoformat(
                format_local_time(due_at, t.link("crm", m.dealer_code).time_zone)
                or format_local_time(due_at)
            )
            yield m.message_id, *lead_key(
                m
            ), f"{local_time:%d-%b-%Y}".upper(), f"{local_time:%-I:%M %p}"


@model
def market_lead_load(t):
    leads = {}
    for (file, e), (_, _, message_id, lead_id, status) in zip(
        t.json("market_lead"), market_lead_vehicle_match(t)
    ):
        link = t.link("crm", file.dealer_code)
        mapped_status = (get_link_setting(link, "status_map", dict) or {}).get(status)
        if lead_id and isinstance(mapped_status, str):
            first_name, *last_name_parts = e["Prospect"]["Name"].split()
            stock_entry = first(
                x
                for x in get_list(e, "Item.Identification")
                if lower(get(x, "Type")) == "stocknumber"
            )
            contact = first_name, " ".join(last_name_parts), get(e, "Prospect.Email")
            vehicle = (
                get(stock_entry, "Value"),
                get(e, "Item.Make"),
                get(e, "Item.Model"),
            )
            leads.setdefault(
                (link.link_id, lead_id),
                (file.file_id, message_id, mapped_status, *contact, *vehicle),
            )
    return [(*key, *lead) for key, lead in leads.items()]


@model
def crm_consumer_search(t):
    with_ids = sorted(
        (row for row in crm_consumer_upsert(t) if row[2]), key=lambda row: row[2]
    )
    for link_id, consumers in group_by(with_ids, lambda row: row[1]).items():
        link = t.link_by_id(link_id)
        for (_, _, consumer_id, _, *details), page, _ in paginate(consumers, 100):
            yield link_id, consumer_id, page, len(
                consumers
            ), link.dealer_code, link.partner, *details
