"""Reference models for the loads that combine all partner feeds and the copy jobs that read the import store."""

from types import SimpleNamespace

from tests.models import dms_formats
from tests.models.basics import (
    get_attribute,
    day,
    parse_delimited,
    get_list,
    first,
    get,
    group_by,
    parse_integer,
    latest_known,
    lower,
    model,
    parse_number,
    read_xml,
    sorted_set,
)
from tests.models.dms_formats import (
    complete_file_sets,
    parse_envelope_records,
    imported_records,
)


def record(delivery, source, position, **values):
    file_id = getattr(delivery, "file_id", None) or getattr(delivery, "message_id", 0)
    sort_key = delivery.landed_at, source, file_id, position
    return SimpleNamespace(
        place=sort_key,
        source=source,
        file_id=file_id,
        code=delivery.dealer_code,
        values=values,
    )


def group_versions(t, records, *key):
    """Yield the versions for each dealer link and key in arrival order, keeping the first record per file."""

    def get_business_key(r):
        return r.code, *[r.values.get(name) or None for name in key]

    file_groups = group_by(
        records, lambda r: (r.source, r.file_id, get_business_key(r))
    ).values()
    deduplicated = sorted(
        (min(group, key=lambda r: r.place[3]) for group in file_groups),
        key=lambda r: r.place,
    )
    versions_by_key = group_by(
        deduplicated,
        lambda r: (*get_business_key(r), None in get_business_key(r) and r.place),
    )
    for (dealer_code, *key_values, _), versions in versions_by_key.items():
        yield from [
            ((link.link_id, *key_values), versions)
            for link in t.links("dms", dealer_code)
        ]


def known(versions, *field_names):
    return [
        latest_known(version.values.get(name) for version in versions)
        for name in field_names
    ]


def parse_bundle_fragment(bundle, section, key):
    return read_xml(get((get(bundle, section, dict) or {}).get(key or None), ""))


def contact(element):
    field_mapping = {"customer_no": "NameRecId", "last_name": "LastName"}
    return {
        field: get_attribute(element, "CustRecord/ContactInfo", attribute)
        for field, attribute in field_mapping.items()
    }


def order_records(t):
    files = {file.file_id: file for file in t.landed_files}
    for lines in group_by(
        t.ro_lines, lambda x: (x.file_id, x.dealer_code, x.ro_no)
    ).values():
        header = min(lines, key=lambda line: line.line_no)
        values = vars(header) | {
            "open_date": day(header.open_date),
            "total": parse_number(header.ro_total),
        }
        yield record(
            header,
            "ro_lines",
            header.line_no,
            **values,
            codes=[line.op_code for line in lines],
        )
    for row, (*_, order) in zip(
        dms_formats.repair_order_xml_format(t),
        parse_envelope_records(t, "ro_xml", "RepairOrder"),
    ):
        values = dict(
            zip(("ro_no", "vin", "open_date", "total"), row[3:7]),
            codes=row[8],
            **contact(order),
        )
        yield record(files[row[0]], "ro_xml", row[1], **values)
    orders_by_file = {file.file_id: orders for file, orders in t.json("ro_json", list)}
    for row in dms_formats.repair_order_json_format(t):
        customer = get(orders_by_file[row[0]][row[1] - 1], "customer", dict)
        values = {
            "ro_no": row[2],
            "vin": row[3],
            "open_date": row[4] and row[4].date(),
            "total": row[7],
            "cost": row[8],
        }
        values |= {
            "customer_no": get(customer, "arcId"),
            "last_name": get(customer, "lastName"),
        }
        yield record(
            files[row[0]],
            "ro_json",
            row[1],
            **values,
            codes=[op_code for op_code, _ in row[11]],
        )
    bundles = {file.file_id: bundle for file, bundle in t.json("ro_bundle")}
    for row in dms_formats.repair_order_bundle_format(t):
        order = read_xml(bundles[row[0]]["root_repair_orders"][row[1] - 1])
        values = {
            "ro_no": row[2],
            "open_date": row[3],
            "total": row[4],
            "cost": row[8],
            "codes": row[9],
            "last_name": row[10],
        }
        values |= {
            "customer_no": order.findtext("CustomerKey"),
            "vin": order.findtext("VIN"),
        }
        yield record(files[row[0]], "ro_bundle", row[1], **values)
    for row in dms_formats.repair_order_history_format(t):
        line = first(
            line
            for _, line in parse_delimited(files[row[0]].body, ",")
            if line.get("ro number") == row[1]
        )
        values = dict(
            zip(("ro_no", "open_date", "total", "vin", "customer_no"), row[1:6])
        )
        values["last_name"] = line.get("last name")
        yield record(
            files[row[0]],
            "ro_history",
            1,
            **values,
            codes=[op_code for op_code, _ in row[8]],
        )
    for _, file, joined_rows in complete_file_sets(t):
        for line_no, order_row, customer, _ in (
            line for line in joined_rows if line[2] and line[3]
        ):
            op_codes = order_row.get("operation code")
            descriptions = order_row.get("operation desc")
            values = {
                "ro_no": order_row.get("repair order no"),
                "customer_no": order_row.get("consumer id"),
                "vin": order_row.get("vin no"),
            }
            values |= {
                "open_date": day(order_row.get("open date"), "d/m/y"),
                "total": parse_number(order_row.get("total amount")),
            }
            values["codes"] = (
                op_codes.split("|")[: len(descriptions.split("|"))]
                if op_codes and descriptions
                else []
            )
            yield record(
                file, "ro_set", line_no, **values, last_name=customer.get("last name")
            )


@model
def repair_order_zone_load(t):
    for key, versions in group_versions(
        t, (r for r in order_records(t) if r.values["ro_no"]), "ro_no"
    ):
        latest = versions[-1]
        customer_vehicle_fields = [
            latest.values[name] or None for name in ("customer_no", "last_name", "vin")
        ]
        op_codes = sorted_set(
            op_code for version in versions for op_code in version.values["codes"]
        )
        yield *key, *known(
            versions, "open_date", "total", "cost"
        ), *customer_vehicle_fields, op_codes, latest.source, latest.file_id


def appointment_records(t):
    files = {file.file_id: file for file in t.landed_files}
    for row, (*_, appointment) in zip(
        dms_formats.appointment_xml_format(t),
        parse_envelope_records(t, "appointment_xml", "ServAppointment"),
    ):
        values = {
            "no": row[2],
            "vin": row[4],
            "slot": row[5],
            "updated": row[8],
            "codes": row[10],
            "contracts": row[11],
        }
        yield record(
            files[row[0]], "appointment_xml", row[1], **values, **contact(appointment)
        )
    for message in t.appointment_messages:
        contracts = [
            c for c in message.contracts or [] if c and set(c.values()) != {None}
        ]
        values = {
            "no": message.appointment_no,
            "slot": day(message.slot_date),
            "updated": message.sent_at if message.trans_type else None,
        }
        values["contracts"] = [
            (c["contract_no"], c["contract_name"]) for c in contracts
        ]
        values["codes"] = [get(op, "op_code") for op in message.op_codes or []]
        yield record(message, "appointment_messages", 1, **vars(message) | values)


@model
def appointment_zone_load(t):
    for key, versions in group_versions(
        t, (r for r in appointment_records(t) if r.values["no"]), "no"
    ):
        current, contracts = versions[0], {}
        for version in versions:
            current_ts = current.values["updated"]
            incoming_ts = version.values["updated"]
            current = (
                version
                if not current_ts or (incoming_ts and current_ts < incoming_ts)
                else current
            )
            for contract in version.values["contracts"]:
                contracts.setdefault(contract[0], contract)
        state = [
            current.values[name] or None
            for name in ("slot", "updated", "customer_no", "last_name", "vin")
        ]
        op_codes = sorted_set(
            op_code for version in versions for op_code in version.values["codes"]
        )
        sorted_contracts = sorted(
            contracts.values(), key=lambda c: (c[0] is not None, c[0])
        )
        yield *key, current.source, current.file_id, *state, op_codes, sorted_contracts


def terms(
    date_format,
    no,
    name,
    start,
    amount,
    cost,
    deductible,
    expiration_months,
    expiration_miles,
):
    amounts = map(parse_number, (amount, cost, deductible))
    return (
        no or None,
        name or None,
        day(start, date_format),
        *amounts,
        expiration_months or None,
        expiration_miles or None,
    )


def imported_contracts(source, sale):
    if source == "alder":
        field_names = "Insurance1Name ContractDate Ins1Income Ins1Cost Insurance1Deductible Term Insurance1LimitMiles"
        raw_values = [
            get(first(get_list(sale, name)), "") for name in field_names.split()
        ]
        return [terms("Y-m-d", None, *raw_values)] if raw_values[0] else []
    if source == "cedar":
        name, price, cost, *limits = (
            get(sale, f"Warranty 1 {suffix}")
            for suffix in ("Name", "Sale", "Cost", "Term", "Miles")
        )
        contract = terms(
            "m/d/Y", None, name, get(sale, "Contract Date"), price, cost, None, *limits
        )
        return [contract] if get(sale, "Insurance Profit") else []
    contracts = get_list(sale, "deal.detail.ServiceContracts")
    field_names = "Name StartDate Deductible ExpirationMonths ExpirationMiles"
    name, start_date, *rest = (
        get(first(contracts), f"ServiceContract.Contract{suffix}")
        for suffix in field_names.split()
    )
    prices = [
        get(sale, f"deal.detail.ServiceContract{suffix}")
        for suffix in ("Amount", "Cost")
    ]
    return [terms("Ymd", None, name, start_date, *prices, *rest)] if contracts else []


def price(text):
    return parse_number((text or "").replace(",", ""))


def sale_records(t):
    for row, deal_record in zip(dms_formats.vehicle_sale_format(t), t.deal_records):
        contract_products = [
            p
            for p in deal_record.products or []
            if lower(get(p, "disclosure_type")) == "service_contract"
        ]
        contracts = [
            (None, p["name"] or None, None, p["price"], *[None] * 4)
            for p in contract_products
        ]
        values = {
            "vin": row[4],
            "sold": row[2],
            "buyer": row[14],
            "price": row[7],
            "trade": row[10],
            "covered": row[13],
        }
        yield record(deal_record, "deal_records", row[1], **values, contracts=contracts)
    files = {file.file_id: file for file in t.landed_files}
    for row in dms_formats.vehicle_sale_xml_format(t):
        values = dict(
            zip(("sold", "vin", "cost", "buyer", "trade"), row[3:8]), covered=row[9]
        )
        yield record(files[row[0]], "sale_xml", row[1], **values)
    for row in dms_formats.sale_import_copy(t):
        yield record(
            files[row[0]], "sale_import", row[1], vin=row[4], sold=row[5], price=row[6]
        )
    full_import_outputs = dms_formats.sale_import_copy(
        t, "sale_import_full"
    ), sale_import_buyer_copy(t)
    for row, buyer, (file, _, source, sale) in zip(
        *full_import_outputs, imported_records(t, "sale_import_full")
    ):
        contracts = imported_contracts(source, sale)
        values = {
            "vin": row[4],
            "sold": row[5],
            "price": row[6],
            "buyer": buyer[5],
            "covered": bool(contracts),
        }
        yield record(file, "sale_import_full", row[1], **values, contracts=contracts)
    for file in t.files("sale_history"):
        for line_no, line in parse_delimited(file.body, ","):
            values = {
                "sold": day(line.get("contract date")),
                "buyer": line.get("customer number") or None,
            }
            yield record(
                file,
                "sale_history",
                line_no,
                **values,
                vin=line.get("vin"),
                price=price(line.get("list price")),
            )
    for _, file, joined_rows in complete_file_sets(t, "sale_set", "VS"):
        for line_no, line, customer, vehicle in joined_rows:
            values = {
                "vin": line.get("vin no"),
                "sold": day(line.get("sale date"), "d/m/y"),
                "buyer": line.get("consumer id"),
            }
            if customer and vehicle and values["vin"] and values["buyer"]:
                prices = {
                    "price": price(line.get("listed price")),
                    "trade": price(line.get("trade in value")),
                }
                yield record(file, "sale_set", line_no, **values, **prices)
    for file, bundle in t.json("sale_bundle"):
        for position, entry in enumerate(get_list(bundle, "root_deals"), 1):
            if (deal := read_xml(get(entry, ""))) is not None:
                yield record(
                    file, "sale_bundle", position, **parse_bundled_sale(bundle, deal)
                )


def parse_bundled_sale(bundle, deal):
    values = {
        "vin": deal.findtext("VIN"),
        "sold": day(deal.findtext("DealDate"), "Ymd"),
    }
    values["buyer"] = deal.findtext("BuyerCustomerNumber") or None
    if (
        details := parse_bundle_fragment(
            bundle, "deals_details", deal.findtext("DealNumber")
        )
    ) is not None:
        field_names = "Number Name StartDate Amount Cost Deductible ExpirationMonths ExpirationMiles".split()
        contracts = details.findall("ServiceContracts/ServiceContract")
        values["contracts"] = [
            terms("Ymd", *[c.findtext(f"Contract{name}") for name in field_names])
            for c in contracts
        ]
        values |= {
            "price": price(details.findtext("RetailPrice")),
            "trade": price(details.findtext("TradeAllowance")),
        }
        values["covered"] = bool(contracts)
    return values


@model
def vehicle_sale_all_feeds_load(t):
    for key, versions in group_versions(t, sale_records(t), "vin", "sold"):
        sources = [version.source for version in versions]
        values = known(versions, "buyer", "price", "cost", "trade", "covered")
        yield *key, *values, sorted_set(sources), sources[-1], len(sources)


@model
def vehicle_sale_zone_load(t):
    for key, versions in group_versions(t, sale_records(t), "vin", "sold"):
        yield *key, *versions[0].place[1:], *known(versions, "price", "trade"), len(
            versions
        )


@model
def sale_contract_terms_load(t):
    for (link_id, *sale_key), versions in group_versions(
        t, sale_records(t), "vin", "sold"
    ):
        contract_rows = [
            (*v.place[1:], position, c)
            for v in versions
            for position, c in enumerate(v.values.get("contracts", []), 1)
        ]
        for (*lineage, contract), *duplicates in group_by(
            contract_rows, lambda row: row[-1][0]
        ).values():
            yield link_id, *lineage, *sale_key, *contract, len(duplicates)


@model
def sale_import_buyer_copy(t):
    vins = (row[4] for row in dms_formats.sale_import_copy(t, "sale_import_full"))
    for vin, (file, position, source, sale) in zip(
        vins, imported_records(t, "sale_import_full")
    ):
        if source == "alder":
            email, zip_code = (
                get(first(get_list(sale, name)), "")
                for name in ("Email1", "ZipOrPostalCode")
            )
            buyer = (
                None,
                get(sale, "user.firstName"),
                get(sale, "user.lastName"),
                email,
                get(sale, "user.sms"),
                zip_code,
            )
            optouts = get(sale, "user.doNotContact", dict)
            optin_flags = [
                not get(optouts, "email", bool),
                True,
                True,
                not get(optouts, "sms", bool),
            ]
            optin_flags = (
                [None] * 4
                if optouts is None or get(optouts, "ever", bool)
                else optin_flags
            )
        elif source == "birch":
            customer_info = get(sale, "customerInformation", dict)
            buyer = [
                get(sale, f"Buyer{name}")
                for name in ("CustomerNumber", "FirstName", "LastName")
            ]
            buyer += [
                get(customer_info, name) for name in ("Email1", "CellPhone", "ZipCode")
            ]
            optin_flags = [
                get(customer_info, f"AllowContactBy{channel}") == "Y"
                for channel in ("Email", "Phone", "Postal", "Phone")
            ]
        else:
            field_names = (
                "Customer Number",
                "First Name",
                "Last Name",
                "Email 1",
                "Cell Phone",
                "Zip",
            )
            buyer = [get(sale, name) for name in field_names]
            optin_flags = [
                get(sale, f"Block {channel}") == "N"
                for channel in ("Email", "Phone", "Mail", "Phone")
            ]
        yield file.file_id, position, file.dealer_code, source, vin, *[
            value or None for value in buyer
        ], *optin_flags


@model
def repair_order_import_copy(t):
    copied_keys = set()
    for order in sorted(t.imported_orders, key=lambda row: row.import_id):
        partner = lower(order.source) or None
        if (
            not (partner and order.opened_at)
            or (partner, order.dealer_code, order.ro_no) in copied_keys
        ):
            yield order.import_id, partner, (
                "duplicate" if partner and order.opened_at else "invalid"
            ), *[None] * 17
            continue
        copied_keys |= (
            set()
            if order.ro_no is None
            else {(partner, order.dealer_code, order.ro_no)}
        )
        link_id = first(
            link.link_id
            for link in t.links("dms", order.dealer_code)
            if link.partner.lower() == partner
        )
        yield (
            *(
                order.import_id,
                partner,
                "copied",
                link_id,
                order.ro_no,
                order.opened_at,
                order.closed_at,
                order.total_amount,
            ),
            *(
                "warranty" if order.warranty else "consumer",
                order.details,
                order.consumer_name,
                order.email,
                order.cell_phone,
                order.zip,
            ),
            *(
                order.email_optin,
                order.phone_optin,
                order.vin,
                order.make,
                parse_integer(order.model_year),
                order.mileage,
            ),
        )
