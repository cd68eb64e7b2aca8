"""Reference models for CRM partner polls, updates and events, and for lead state after all changes."""

from datetime import timedelta

from tests.models import crm
from tests.models.basics import (
    get_list,
    first,
    get,
    group_by,
    parse_to_utc,
    parse_integer,
    last,
    get_link_setting,
    model,
    sorted_set,
)
from tests.models.crm import (
    POLL_INTERVAL,
    changes,
    lead_key,
    leads,
    parse_polled_leads,
    extract_supplied_fields,
    salespeople_by_id,
    vins,
)


def salesperson_ids(assignees):
    return [
        sorted(
            {
                salesperson_id
                for salesperson_id, (_, is_primary) in assignees
                if is_primary == flag
            }
        )
        for flag in (True, False)
    ]


@model
def polled_lead_load(t):
    seen = set()
    for file, poll in t.json("lead_poll"):
        link = t.link("crm", file.dealer_code)
        elements = get_list(poll, "leads")
        for row in (
            parse_polled_leads(
                file,
                elements,
                parse_to_utc(get(poll, "since")) or file.landed_at - POLL_INTERVAL,
            )
            if link
            else []
        ):
            if row[2] and (link.link_id, row[2]) in seen:
                continue
            seen.add((link.link_id, row[2]))
            e = elements[row[1] - 1]
            values = [
                get(e, path)
                for path in (
                    "status.status",
                    "firstNote.note",
                    "agent.userID",
                    "agent.familyName",
                )
            ]
            vehicles = [
                (
                    *[get(v, name) or None for name in ("vin", "make", "model")],
                    parse_integer(get(v, "year")),
                    {True: "New", False: "Used"}.get(get(v, "isNew", bool)),
                )
                for v in get_list(e, "vehiclesOfInterest")
                if isinstance(v, dict)
            ]
            yield *row[:2], link.link_id, *row[2:5], *row[7:9], *[
                value or None for value in values
            ], vehicles


def read_update(feed, update):
    """Return an update's lead ID, its status as a list (empty if it sets no status) and its salesperson IDs."""
    if feed == "update_roles":
        deal = first(get_list(update, "Deals"))
        return (
            get(deal, "DealId"),
            [get(deal, "Status")],
            [get(x, "EmployeeRef") for x in get_list(deal, "UserRoles")],
        )
    if feed == "update_agent":
        return (
            get(update, "leadID"),
            [*filter(None, [get(update, "status.status")])],
            [get(update, "agent.userID")],
        )
    if feed == "update_detail":
        salesperson_id = get(update, "bdc.id") or get(update, "advisor.id")
        return get(update, "id"), [get(update, "status") or "Active"], [salesperson_id]
    status = [*filter(None, [get(update, "leadStatus")])]
    return get(update, "id"), status, [get(update, "bdcID") or get(update, "contactID")]


@model
def partner_lead_update_apply(t):
    leads_by_key = leads(t)
    feeds = ("update_flat", "update_detail", "update_agent", "update_roles")
    states = {
        key: [lead.lead_status, salespeople_by_id(lead.salespersons), 0]
        for key, lead in leads_by_key.items()
    }
    updates = [pair for feed in feeds for pair in t.json(feed)]
    for file, update in sorted(
        updates, key=lambda pair: (pair[0].landed_at, pair[0].file_id)
    ):
        lead_id, status, assignee_ids = read_update(file.feed, update)
        candidates = [
            m
            for m in leads_by_key.values()
            if m.dealer_code == file.dealer_code and m.landed_at <= file.landed_at
        ]
        lead = first(m for m in candidates if m.crm_lead_id == lead_id)
        if (
            not lead
            and file.feed == "update_flat"
            and (consumer_id := get(update, "personApiID"))
        ):
            recent = [
                m for m in candidates if file.landed_at - m.landed_at <= timedelta(30)
            ]
            lead = last(
                m
                for m in recent
                if m.crm_consumer_id == consumer_id
                and get(update, "vin") in vins(m.vehicles)
            )
        if lead:
            (old_status, assignees, count), new_assignees = states[lead_key(lead)], {
                x: (None, True) for x in assignee_ids if x
            }
            keep_existing = (
                not new_assignees
                or file.feed in feeds[:2]
                and new_assignees.keys() <= assignees.keys()
            )
            states[lead_key(lead)] = (
                first(status, old_status),
                (assignees if keep_existing else {}) | new_assignees,
                count + 1,
            )
    return [
        (*key, status, *salesperson_ids(assignees.items()), count)
        for key, (status, assignees, count) in states.items()
    ]


@model
def historical_lead_load(t):
    prospects = [
        (file, x.text)
        for file, root in t.xml("lead_history")
        for x in root.findall("Prospect/ProspectId")
    ]
    return {(file.dealer_code, lead_id) for file, lead_id in prospects if lead_id}


def events(t):
    """Yield each valid event's file, lead ID, consumer ID, mapped status and salesperson (reassignments only)."""
    for file, root in t.xml("lead_event"):
        lead_id, consumer_id = (
            root.findtext(f"Record/Identifier/{tag}")
            for tag in ("ProspectId", "NameRecId")
        )
        tags = "EventId", "EventName", "PrimarySalesperson"
        event_type, event_name, salesperson = (
            root.findtext(f"Record/Disposition/Disposition{tag}") for tag in tags
        )
        link = t.link("crm", file.dealer_code)
        if link and lead_id and (salesperson or event_type not in ("29", "30")):
            status = get(
                (get_link_setting(link, "status_map", dict) or {}).get(
                    event_name or None
                ),
                "",
            )
            yield file, lead_id, consumer_id or None, status, (
                salesperson if event_type in ("29", "30") else None
            )


@model
def lead_event_apply(t):
    ignored_keys = historical_lead_load(t) | {
        lead_key(m) for m in t.lead_records if m.origin != "Internet"
    }
    by_lead = group_by(events(t), lambda event: (event[0].dealer_code, event[1]))
    for lead, _ in crm.linked_leads(t):
        key, status, consumer_id = (
            lead_key(lead),
            lead.lead_status,
            lead.crm_consumer_id,
        )
        assignees = list(salespeople_by_id(lead.salespersons).items())
        applied_events = [
            event
            for event in by_lead[key]
            if key not in ignored_keys and event[0].landed_at >= lead.landed_at
        ]
        for _, _, event_consumer_id, status, salesperson in applied_events:
            consumer_id = (
                event_consumer_id
                if event_consumer_id and not consumer_id
                else consumer_id
            )
            if salesperson:
                new_primary = salesperson.replace(" ", ""), (salesperson, True)
                assignees = [
                    (
                        new_primary
                        if is_primary and name != salesperson
                        else (id_, (name, is_primary))
                    )
                    for id_, (name, is_primary) in assignees
                ]
                assignees = assignees or [new_primary]
        yield *key, key in ignored_keys, status, consumer_id, *salesperson_ids(
            assignees
        ), len(applied_events)


def patched_consumers(t):
    types = {"last_name": str, "email": str, "phone": str, "sms_optin": bool}
    leads_by_key = leads(t)
    updates = []
    for m in (m for m in t.lead_records if m.email or m.phone):
        values = {name: getattr(m, name) for name in types if getattr(m, name)}
        values["sms_optin"] = m.sms_optin is not False
        updates.append(
            (
                m.landed_at,
                False,
                m.message_id,
                (m.dealer_code, m.crm_consumer_id or m.message_id),
                values,
            )
        )
    consumers = {update[3]: dict.fromkeys(types) for update in updates}
    for c, payload in changes(t, "consumer"):
        if (lead := leads_by_key.get(lead_key(c))) and lead.landed_at <= c.landed_at:
            consumer_key = c.dealer_code, lead.crm_consumer_id
            updates.append(
                (
                    c.landed_at,
                    True,
                    c.message_id,
                    consumer_key,
                    extract_supplied_fields(payload, **types),
                )
            )
    for *_, key, values in sorted(updates, key=lambda update: update[:3]):
        consumers.get(key, {}).update(values)
    return consumers


@model
def lead_status_lookup(t):
    leads_by_key = leads(t)
    consumers = patched_consumers(t)
    updated_leads = {row[:2]: row for row in crm.lead_update_apply(t)}
    assignees_by_lead = group_by(crm.lead_salesperson_sync(t), lambda row: row[:2])
    for m, (_, link_id, outcome, _, lead_time) in zip(t.lead_records, crm.lead_load(t)):
        state = (
            m.crm_consumer_id,
            m.lead_status,
            m.lead_comment,
            vins(m.vehicles),
            sorted(salespeople_by_id(m.salespersons)),
        )
        if leads_by_key.get(key := lead_key(m)) is m:
            state = *[updated_leads[key][index] for index in (2, 3, 5, 7)], sorted_set(
                row[2] for row in assignees_by_lead[key]
            )
        consumer = consumers.get((m.dealer_code, state[0] or m.message_id))
        if outcome == "inserted":
            details = consumer.values() if consumer else [None] * 4
            yield m.message_id, link_id, t.link_by_id(
                link_id
            ).partner, lead_time, *state, *details
