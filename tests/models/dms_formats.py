import math
import re
from datetime import timedelta

from tests.models.basics import (
    NUMERIC_TYPES,
    add_months,
    get_attribute,
    day,
    parse_delimited,
    get_list,
    first,
    from_millis,
    get,
    group_by,
    parse_to_utc,
    parse_integer,
    last,
    lower,
    model,
    parse_number,
    path_date,
    read_xml,
    sorted_set,
    sum_non_null,
    text_lines,
    trim,
)


def digits_after(label, text):
    match = re.search(f"{label}([0-9]+)", text or "")
    return match and match[1]


@model
def repair_order_lines_format(t):
    for key, lines in group_by(
        (x for x in t.ro_lines if x.ro_no),
        lambda x: (x.file_id, x.dealer_code, x.ro_no),
    ).items():
        lines.sort(key=lambda line: line.line_no)
        header = lines[0]
        year = parse_integer(header.model_year)
        mileage = parse_integer(header.mileage)
        zip_code = parse_integer(header.zip, 64)
        yield (
            *(
                *key,
                day(header.open_date),
                day(header.close_date),
                parse_number(header.ro_total),
                header.customer_no,
                header.vin,
            ),
            None if zip_code is None else str(zip_code),
            *(
                digits_after("Cell:", header.phones),
                digits_after("Home:", header.phones),
                year,
                mileage,
            ),
            (
                ("U" if mileage > 3000 and year < 2025 else "N")
                if year and mileage
                else None
            ),
            [(line.op_code, line.op_desc) for line in lines],
        )


def parse_envelope_records(t, feed, tag):
    for file, root in t.xml(feed):
        sender_ids = [
            root.findtext(f"ApplicationArea/Sender/{part}Number") or ""
            for part in ("Store", "Area", "Dealer")
        ]
        for position, element in enumerate(
            root.findall(tag) if any(sender_ids) else [], 1
        ):
            yield file.file_id, position, "_".join(sender_ids), root, element


@model
def repair_order_xml_format(t):
    for file_id, position, dms_id, _, order in parse_envelope_records(
        t, "ro_xml", "RepairOrder"
    ):
        header = (
            {}
            if order.find("RoRecord/Rogen") is None
            else order.find("RoRecord/Rogen").attrib
        )
        phones = {
            p.get("Type"): p.get("Num") or None
            for p in order.findall("CustRecord/ContactInfo/Phone")
        }
        email = order.find("CustRecord/ContactInfo/Email")
        yield (
            *(
                file_id,
                position,
                dms_id,
                header.get("RoNo") or None,
                header.get("Vin") or None,
            ),
            day(header.get("RoCreateDate"), "m/d/Y"),
            sum_non_null(
                parse_number(header.get(f"{payer}RoTotalAmt"))
                for payer in ("Cust", "Warr", "Intr")
            ),
            ",".join(
                sorted_set(
                    x.get("PayType") for x in order.findall("RoRecord/Rolabor/RoAmts")
                )
            )
            or None,
            [
                x.get("OpCode") or None
                for x in order.findall("RoRecord/Rolabor/OpCodeLaborInfo")
            ],
            *(
                phones.get("C"),
                phones.get("H"),
                None if email is None else "@" in email.get("MailTo", ""),
            ),
        )


@model
def vehicle_sale_xml_format(t):
    for file_id, position, dms_id, _, deal in parse_envelope_records(
        t, "sale_xml", "FIDeal"
    ):
        trade_ins, personal_details = deal.findall("FIDealFin/TradeIn"), deal.findall(
            "Buyer/CustRecord/CustPersonal"
        )
        yield (
            *(
                file_id,
                position,
                dms_id,
                day(get_attribute(deal, "FIDealFin", "CloseDealDate"), "m/d/Y"),
            ),
            get_attribute(deal, "FIDealFin/TransactionVehicle/Vehicle", "Vin"),
            parse_number(
                get_attribute(deal, "FIDealFin/TransactionVehicle", "VehCost")
            ),
            get_attribute(deal, "Buyer/CustRecord/ContactInfo", "NameRecId"),
            *[
                sum_non_null(parse_number(trade_in.get(name)) for trade_in in trade_ins)
                for name in ("ActualCashValue", "Payoff")
            ],
            any(
                x.get("ServContYN") == "Y"
                for x in deal.findall("FIDealFin/WarrantyInfo/ServiceCont")
            ),
            (
                all(x.get("OptOut") != "Y" for x in personal_details)
                if personal_details
                else None
            ),
        )


@model
def appointment_xml_format(t):
    for file_id, position, _, root, appointment in parse_envelope_records(
        t, "appointment_xml", "ServAppointment"
    ):
        sent_at = parse_to_utc(root.findtext("ApplicationArea/CreationDateTime"))
        trans_type = appointment.get("TransType")
        rescheduled = lower(trans_type) in ("update", "delete") if trans_type else None
        warranties = appointment.findall("ServVehicle/VehicleServInfo/VehExtWarranty")
        contracts = [
            (w.get("ContractNo") or None, w.get("ContractName") or None)
            for w in warranties
        ]
        yield (
            *(
                file_id,
                position,
                appointment.get("ApptNo") or None,
                get_attribute(appointment, "RODetail", "RONo"),
            ),
            get_attribute(appointment, "ServVehicle/Vehicle", "Vin"),
            day(
                get_attribute(appointment, "AppointmentTime/DateTimeStamp", "Date"),
                "m/d/Y",
            ),
            get_attribute(appointment, "AppointmentTime/DateTimeStamp", "Time"),
            *(
                rescheduled,
                sent_at if trans_type else None,
                sent_at if rescheduled is False else None,
            ),
            [
                x.get("OpCode") or None
                for x in appointment.findall("RODetail/Operation")
            ],
            [contract for contract in contracts if any(contract)],
        )


@model
def repair_order_json_format(t):
    for file, orders in t.json("ro_json", list):
        for position, order in enumerate(orders, 1):
            advisor_names = [
                " ".join(filter(None, (get(a, "firstName"), get(a, "lastName"))))
                for a in get_list(order, "primaryAdvisor")
            ]
            costs = [
                get(order, f"invoice.{payer}Pay.{cost_type}CostAmount", NUMERIC_TYPES)
                or 0
                for payer in ("customer", "warranty", "internal", "insurance")
                for cost_type in ("labor", "part")
            ]
            operations = [
                op
                for job in get_list(order, "jobs")
                for op in get_list(job, "operations")
            ]
            in_miles = lower(get(order, "vehicle.mileageOut.unit")) == "mi"
            yield (
                *(
                    file.file_id,
                    position,
                    get(order, "repairOrderNumber"),
                    get(order, "vehicle.vin"),
                ),
                *[
                    from_millis(get(order, name, NUMERIC_TYPES) or None)
                    for name in ("checkinTime", "closedTime")
                ],
                *(
                    last(filter(None, advisor_names)),
                    get(order, "invoice.invoiceAmount", NUMERIC_TYPES),
                    sum(costs),
                ),
                *[
                    ",".join(
                        sorted_set(get(job, name) for job in get_list(order, "jobs"))
                    )
                    for name in ("payType", "concern")
                ],
                [
                    (get(op, "opcode"), (get(op, "opcodeDescription") or "")[:305])
                    for op in operations
                ],
                get(order, "vehicle.mileageOut.value", int) if in_miles else None,
                get(
                    last(
                        p
                        for p in get_list(order, "customer.phones")
                        if lower(get(p, "phoneType")) == "mobile"
                    ),
                    "number",
                ),
            )


@model
def repair_order_bundle_format(t):
    for file, bundle in t.json("ro_bundle"):
        for position, entry in enumerate(get_list(bundle, "root_repair_orders"), 1):
            order = read_xml(get(entry, ""))
            if order is None:
                continue
            details, customer, vehicle = (
                read_xml(
                    get(
                        (get(bundle, section, dict) or {}).get(
                            order.findtext(key) or None
                        ),
                        "",
                    )
                )
                for section, key in (
                    ("ro_details", "RepairOrderNumber"),
                    ("customers", "CustomerKey"),
                    ("vehicles", "VIN"),
                )
            )
            payer_totals = {"C": 0, "W": 0, "I": 0}
            cost = 0
            op_codes = []
            for line in (
                [] if details is None else details.findall("Detail/LaborDetails/Labor")
            ):
                if line.findtext("LineType") == "A" and line.findtext("LaborOpCode"):
                    op_codes.append(line.findtext("LaborOpCode"))
                if line.findtext("LinePaymentMethod") in payer_totals:
                    payer_totals[line.findtext("LinePaymentMethod")] += (
                        parse_number(line.findtext("LaborAmount")) or 0
                    )
                    cost += parse_number(line.findtext("LaborCost")) or 0
            for line in (
                [] if details is None else details.findall("Detail/PartLines/PartLine")
            ):
                if payer := {"O": "C", "S": "C", "W": "W", "I": "I"}.get(
                    line.findtext("TransGroup")
                ):
                    quantity = parse_number(line.findtext("Quantity")) or 0
                    payer_totals[payer] += (
                        parse_number(line.findtext("NetPrice")) or 0
                    ) * quantity
                    cost += (parse_number(line.findtext("Cost")) or 0) * quantity
            in_service_date = (
                None
                if vehicle is None
                else day(vehicle.findtext("DateInService"), "Ymd")
            )
            warranty_months = (
                None
                if vehicle is None
                else parse_integer(vehicle.findtext("WarrantyMonths"))
            )
            yield (
                *(file.file_id, position, order.findtext("RepairOrderNumber") or None),
                *(
                    day(order.findtext("OpenDate"), "Ymd"),
                    parse_number(order.findtext("TotalSale")),
                    *payer_totals.values(),
                ),
                *(
                    cost,
                    op_codes,
                    None if customer is None else customer.findtext("LastName") or None,
                ),
                (
                    None
                    if customer is None
                    else customer.findtext("AllowContactByEmail") == "Y"
                ),
                (
                    add_months(in_service_date, warranty_months)
                    if in_service_date and warranty_months is not None
                    else None
                ),
            )


@model
def repair_order_history_format(t):
    for file in t.files("ro_history"):
        lines = [
            line for _, line in parse_delimited(file.body, ",") if line.get("ro number")
        ]
        for ro_no, (header, *other_lines) in group_by(
            lines, lambda line: line["ro number"]
        ).items():
            yield (
                *(
                    file.file_id,
                    ro_no,
                    day(header.get("open date")),
                    parse_number(header.get("total sale", "").replace(",", "")),
                ),
                *(header.get("vin") or None, header.get("customer number") or None),
                (
                    parse_integer(header["ro mileage"])
                    if re.fullmatch("[0-9]+", header.get("ro mileage", ""))
                    else None
                ),
                {"NEW": "N", "USED": "U"}.get(header.get("new/used")),
                [
                    (
                        trim(x.get("operation codes", ""))[:255],
                        trim(x.get("operation code descriptions", ""))[:305],
                    )
                    for x in (header, *other_lines)
                ],
            )


def group_files_by_folder(t, feed="ro_set"):
    return group_by(t.files(feed), lambda file: file.path.rpartition("/")[0]).items()


def filter_files_by_type(files, kind):
    return [file for file in files if kind in file.path.rpartition("/")[2]]


def complete_file_sets(t, feed="ro_set", main_file_type="RO"):
    def normalize_value(column, value):
        return (
            re.sub(r"\A([0-9]+)\.[0-9]+\Z", r"\1", value)
            if column in id_columns
            else value
        ) or None

    id_columns = ("consumer id", "dealer customer no")
    for folder, files in group_files_by_folder(t, feed):
        selected_files = [
            last(file for file in filter_files_by_type(files, kind) if file.body)
            for kind in (main_file_type, "CONS", "VEH")
        ]
        if not all(selected_files):
            continue
        main_rows, customer_rows, vehicle_rows = (
            [
                (
                    line_no,
                    {
                        column: normalize_value(column, value)
                        for column, value in row.items()
                    },
                )
                for line_no, row in parse_delimited(f.body, ";")
            ]
            for f in selected_files
        )
        customers_by_no, vehicles_by_vin = {}, {}
        for _, row in sorted(
            customer_rows, key=lambda x: (sum(map(bool, x[1].values())), -x[0])
        ):
            customers_by_no[row.get("dealer customer no")] = row
        sorted_by_completeness = sorted(
            vehicle_rows, key=lambda x: (sum(map(bool, x[1].values())), -x[0])
        )
        for _, row in sorted(
            sorted_by_completeness,
            key=lambda x: (x[1].get("oem name") or "", x[1].get("model") or ""),
        ):
            vehicles_by_vin[row.get("vin no")] = row
        joined_rows = [
            (
                line_no,
                row,
                customers_by_no.get(row.get("consumer id")),
                vehicles_by_vin.get(row.get("vin no")),
            )
            for line_no, row in main_rows
        ]
        yield folder, selected_files[0], joined_rows


@model
def repair_order_set_merge(t):
    for folder, _, joined_rows in complete_file_sets(t):
        for order, customer, vehicle in {
            tuple(o.values()): (o, c, v) for _, o, c, v in joined_rows if c and v
        }.values():
            op_codes = order.get("operation code")
            descriptions = order.get("operation desc")
            yield (
                *(
                    folder,
                    order.get("repair order no"),
                    order.get("consumer id"),
                    order.get("vin no"),
                ),
                *(
                    day(order.get("open date"), "d/m/y"),
                    parse_number(order.get("total amount")),
                ),
                *(
                    customer.get("last name"),
                    customer.get("email"),
                    vehicle.get("make"),
                    vehicle.get("model"),
                ),
                (
                    op_codes.split("|")[: len(descriptions.split("|"))]
                    if op_codes and descriptions
                    else []
                ),
            )


@model
def file_set_orphans(t):
    for _, file, joined_rows in complete_file_sets(t):
        for line_no, order, customer, vehicle in joined_rows:
            if not (customer and vehicle):
                keys = [
                    order.get(name)
                    for name in ("repair order no", "consumer id", "vin no")
                ]
                yield file.file_id, line_no, *keys, not customer, not vehicle


@model
def file_set_completeness(t):
    for folder, files in group_files_by_folder(t):
        missing_types = [
            kind
            for kind in ("CONS", "RO", "VEH")
            if not any(file.body for file in filter_files_by_type(files, kind))
        ]
        unrecognized_files = [
            file
            for file in files
            if not any(
                filter_files_by_type([file], kind) for kind in ("CONS", "RO", "VEH")
            )
        ]
        yield folder, path_date(files[0].path), len(files), len(
            unrecognized_files
        ), missing_types, not missing_types


def party(deal, *roles):
    return first(
        customer
        for customer in deal.customers or []
        if get(customer, "party_role") in roles
    )


def private_party(deal, *roles):
    customer = party(deal, *roles)
    return None if lower(get(customer, "customer_type")) == "business" else customer


def contract_names(deal):
    return [
        p["name"]
        for p in deal.products or []
        if lower(get(p, "disclosure_type")) == "service_contract"
    ]


@model
def vehicle_sale_format(t):
    for deal in t.deal_records:
        vehicle, trade_in = last(deal.vehicles), first(deal.trade_ins)
        prices = {
            lower(get(p, "price_type")): p["amount"]
            for p in get_list(vehicle, "prices")
            if get(p, "amount", float)
        }
        yield (
            *(
                deal.file_id,
                deal.record_no,
                day(deal.contract_date),
                day(deal.delivery_date) or day(deal.promised_date),
            ),
            *(
                get(vehicle, "vin"),
                get(vehicle, "odometer", int),
                {"new": "N", "used": "U"}.get(lower(get(vehicle, "stock_type"))),
            ),
            *(prices.get("retail_price"), prices.get("msrp")),
            (
                None
                if vehicle is None
                else sum_non_null(get_list(vehicle, "adjustments")) or 0
            ),
            *(
                get(trade_in, "cash_value", float),
                get(trade_in, "payoff", float),
                contract_names(deal),
                bool(contract_names(deal)),
            ),
            get(private_party(deal, "BUYER"), "customer_no"),
            get(private_party(deal, "COBUYER", "CO_BUYER"), "customer_no"),
        )


@model
def deal_lookup_keys(t):
    lookup_keys = []
    for deal in t.deal_records:
        vin = get(last(deal.vehicles), "vin")
        buyer_no = get(party(deal, "BUYER"), "customer_no")
        cobuyer_no = get(party(deal, "COBUYER", "CO_BUYER"), "customer_no")
        if deal.deal_id and vin and buyer_no:
            deal_keys = {
                ("deal", deal.deal_id),
                ("vehicle", vin),
                ("customer", buyer_no),
            }
            deal_keys |= (
                {("customer", cobuyer_no)}
                if cobuyer_no not in (None, "", "0")
                else set()
            )
            lookup_keys += [
                (deal.dealer_code, deal.landed_at.date(), *key) for key in deal_keys
            ]
    return [
        (*key, len(group))
        for key, group in group_by(lookup_keys, lambda key: key).items()
    ]


@model
def deal_payment_schedule(t):
    def try_add_days(base_date, days):
        try:
            return base_date and base_date + timedelta(days)
        except OverflowError:
            return None

    interval_days = {
        "weekly": 7,
        "bi_weekly": 14,
        "fortnightly": 14,
        "semi_monthly": 15,
        "yearly": 365,
        "one_time": 0,
    }
    interval_months = {"monthly": 1, "quarterly": 3, "semi_annually": 6}
    days_per_payment = interval_days | {
        "one_time": 1,
        "quarterly": 91,
        "semi_annually": 182,
    }
    for deal in t.deal_records:
        frequency = lower(get(deal.payment, "frequency"))
        term = get(deal.payment, "term", int)
        start_date = (
            day(deal.contract_date)
            or day(deal.delivery_date)
            or day(deal.promised_date)
        )
        first_payment_date = try_add_days(
            start_date, get(deal.payment, "days_to_first", int) or 0
        )
        end_date = None
        if frequency in interval_days:
            end_date = try_add_days(
                first_payment_date, (term or 0) * interval_days[frequency]
            )
        elif frequency in interval_months:
            end_date = first_payment_date
            remaining_payments = term or 0
            while end_date and remaining_payments > 0:
                end_date = add_months(end_date, interval_months[frequency])
                remaining_payments = remaining_payments - 1
        if frequency not in ("", "monthly"):
            term = (
                math.ceil(term * days_per_payment[frequency] / 30.44)
                if term and frequency in days_per_payment
                else None
            )
        yield deal.file_id, deal.record_no, first_payment_date, end_date, term


def sales_imports(t, feed="sale_import"):
    for file, document in t.json(feed):
        if get(document, "dataType") == "SALES" and file.dealer_code not in (
            "undefined",
            "N/A",
        ):
            yield file, get(document, "source"), document.get("data")


def imported_records(t, feed):
    for file, source, data in sales_imports(t, feed):
        sales = [data] if isinstance(data, dict) else get_list(data)
        for position, sale in enumerate(
            sales if source in ("alder", "birch", "cedar") else [], 1
        ):
            yield file, position, source, sale


@model
def sale_import_copy(t, feed="sale_import"):
    source_mappings = {
        "alder": (
            "Y-m-d",
            ["VIN", "DealEvent1Date", "OutTheDoorPrice", "VehicleMileage", "none"],
        ),
        "birch": (
            "Ymd",
            "vehicle.VIN DealDate deal.detail.RetailPrice vehicle.Odometer vehicle.DateInInventory".split(),
        ),
        "cedar": (
            "m/d/Y",
            ["VIN", "Contract Date", "List Price", "Mileage", "Inventory Date"],
        ),
    }
    for file, position, source, sale in imported_records(t, feed):
        date_format, field_paths = source_mappings[source]
        vin, sale_date, price, mileage, inventory_date = (
            (
                get(first(get_list(sale, path)), "")
                if source == "alder"
                else get(sale, path)
            )
            for path in field_paths
        )
        sale_date = day(sale_date, date_format)
        inventory_date = day(inventory_date, date_format)
        yield (
            *(
                file.file_id,
                position,
                file.dealer_code,
                source,
                vin or None,
                sale_date,
                parse_number(price),
            ),
            *(
                parse_integer((mileage or "").replace(",", "")),
                (
                    (sale_date - inventory_date).days
                    if sale_date and inventory_date
                    else None
                ),
            ),
        )


@model
def history_file_split(t):
    for file in t.files("ro_history"):
        header, *lines = [line for line in text_lines(file.body or "") if line] or [""]
        chunks = []
        for line_no, line in enumerate(lines, 1):
            size_bytes = len(f"{line},{file.dealer_code}\r\n".encode())
            if not chunks or chunks[-1][2] + size_bytes > 2048:
                chunks.append([line_no, line_no, len(f"{header},dms_id\r\n".encode())])
            chunks[-1][1:] = line_no, chunks[-1][2] + size_bytes
        yield from [
            (file.file_id, chunk_no, *chunk) for chunk_no, chunk in enumerate(chunks, 1)
        ]
