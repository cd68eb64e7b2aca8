import re
from datetime import UTC, datetime, timedelta

from tests.models.basics import (
    NUMERIC_TYPES,
    parse_delimited,
    get_list,
    first,
    get,
    group_by,
    parse_integer,
    last,
    get_link_setting,
    lower,
    model,
    parse_number,
    paginate,
    runs_covering,
    trim,
)


def price(row):
    return parse_number(row.advertised_price or row.drive_away_price)


def condition(row):
    return (
        "U"
        if row.stock_condition == "Demo"
        else {"new": "N", "used": "U"}.get(lower(trim(row.stock_condition)))
    )


def index_by_vehicle(rows):
    return {
        (r.vin or "", r.model or "", r.stock_no or "", r.odometer or ""): r
        for r in rows
    }


def apply_snapshots(t):
    """Return the load log and each dealer's vehicle states as [latest row, first feed time, on-lot flag]."""
    load_log = []
    inventory_by_dealer = {}
    latest_feed_at = {}
    snapshots = group_by(
        t.inventory_rows, lambda r: (r.landed_at, r.feed_at, r.dealer_code)
    )
    for (landed_at, feed_at, dealer_code), rows in sorted(snapshots.items()):
        snapshot, log_key = index_by_vehicle(rows), (dealer_code, feed_at, landed_at)
        if not t.link("inventory", dealer_code) or (
            dealer_code in latest_feed_at and feed_at <= latest_feed_at[dealer_code]
        ):
            load_log.append(
                (
                    *log_key,
                    "stale" if dealer_code in latest_feed_at else "no_dealer",
                    len(snapshot),
                    0,
                    0,
                    0,
                )
            )
            continue
        latest_feed_at[dealer_code], inventory = (
            feed_at,
            inventory_by_dealer.setdefault(dealer_code, {}),
        )
        new_count = len(snapshot.keys() - inventory.keys())
        delisted = [
            state
            for vehicle_key, state in inventory.items()
            if state[2] and vehicle_key not in snapshot
        ]
        for state in delisted:
            state[2] = False
        for vehicle_key, row in snapshot.items():
            inventory[vehicle_key] = [
                row,
                inventory[vehicle_key][1] if vehicle_key in inventory else feed_at,
                True,
            ]
        load_log.append(
            (
                *log_key,
                "applied",
                len(snapshot),
                new_count,
                len(snapshot) - new_count,
                len(delisted),
            )
        )
    return load_log, inventory_by_dealer


def current_stock(t):
    return [
        row
        for inventory in apply_snapshots(t)[1].values()
        for row, _, on_lot in inventory.values()
        if on_lot
    ]


@model
def inventory_stream_load(t):
    return apply_snapshots(t)[0]


@model
def inventory_snapshot_load(t):
    for dealer_code, inventory in apply_snapshots(t)[1].items():
        link_id = t.link("inventory", dealer_code).link_id
        for key, (row, first_seen, on_lot) in inventory.items():
            yield link_id, *key, row.row_id, row.feed_at, first_seen, price(
                row
            ), parse_integer(row.model_year), on_lot


@model
def inventory_search(t):
    for link_id, delisted in group_by(
        (v for v in inventory_snapshot_load(t) if not v[-1]), lambda v: v[0]
    ).items():
        dealer = t.link_by_id(link_id).dealer_name, t.link_by_id(link_id).partner
        for v, page, page_count in paginate(
            sorted(delisted, key=lambda v: (v[7], v[5])), 20
        ):
            yield v[5], link_id, page, len(delisted), page_count, page < page_count, v[
                1
            ], v[3], v[8], v[6], *dealer


@model
def inventory_export(t):
    for r in current_stock(t):
        yield (
            *(
                r.row_id,
                r.dealer_code,
                r.vin,
                r.stock_no,
                r.make,
                r.model,
                condition(r),
                price(r),
            ),
            *(
                (r.photo_urls or "").split(",")[0] or None,
                (r.spec_codes or "").partition("|")[2] or None,
            ),
            "C" if lower(r.certified) == "true" else None,
        )


@model
def inventory_syndication(t):
    for r in current_stock(t):
        for product in ("merch", "sales", "chat"):
            config = get_link_setting(
                t.link("inventory", r.dealer_code), f"syndications.{product}", dict
            )
            if get(config, "active", bool):
                vin = (
                    r.stock_no
                    if product == "sales" and not r.vin and r.stock_no
                    else r.vin
                )
                export_id = (
                    r.dealer_code if product == "chat" else get(config, "dealer_id")
                )
                yield product, r.row_id, export_id, vin, r.stock_no, price(r)


@model
def inventory_csv_format(t):
    for r in t.inventory_rows:
        yield (
            *(
                r.row_id,
                r.dealer_code,
                r.feed_at,
                *[trim(text) or None for text in (r.vin, r.stock_no, r.colour)],
            ),
            *(
                condition(r) or "",
                parse_integer(r.model_year),
                parse_integer(r.odometer),
                price(r),
            ),
            *(
                trim((r.photo_urls or "").split(",")[0]) or None,
                (r.spec_codes or "").split("|")[1:] or None,
            ),
            *(True, "AU"),
        )


@model
def inventory_json_format(t):
    for file, document in t.json("stock_json"):
        name_match = re.fullmatch(
            r"(.*)_([0-9]{1,10})\.json", file.path.rpartition("/")[2]
        )
        for position, v in enumerate(
            get_list(document, "Inventory.listOfVehicles") if name_match else [], 1
        ):
            info, options = get(v, "VehicleInfo", dict), get_list(v, "ListOfOptions")
            valid_options = [o for o in options if get(o, "Description") is not None]
            yield (
                *(
                    file.file_id,
                    position,
                    name_match[1],
                    datetime.fromtimestamp(int(name_match[2]), UTC),
                ),
                *(
                    get(info, "VIN"),
                    get(info, "StockNumber"),
                    get(info, "Year", int),
                    get(info, "IsCertified", bool),
                ),
                *(
                    get(v, "Pricing.List", NUMERIC_TYPES),
                    "N" if get(info, "IsNew", bool) else "U",
                ),
                get(first(get_list(v, "ListOfPhotos")), "PhotoUrl"),
                [
                    o["Description"]
                    for o in valid_options
                    if get(o, "Header") == "Priority"
                ],
                [
                    o["Description"]
                    for o in valid_options
                    if get(o, "Header") != "Priority"
                ],
            )


@model
def inventory_xml_to_csv(t):
    def clean(text):
        return trim(re.sub("[\r\n]", "", text or ""))

    text_tags = ("vin", "stocknumber", "price", "description")
    for file, root in t.xml("stock_xml"):
        for position, item in enumerate(root.findall("item"), 1):
            specifications = [
                f"specification_name: {clean(s.findtext('name'))} specification_value: {clean(s.findtext('value'))}"
                for s in item.findall("specifications/specification")
            ]
            yield (
                *(
                    file.file_id,
                    position,
                    *[clean(item.findtext(tag)) for tag in text_tags],
                ),
                *(
                    "|".join(
                        clean(url.text) for url in item.findall("images/imageurl")
                    ),
                    "|".join(specifications),
                ),
                sorted(
                    {child.tag for child in item}
                    - {*text_tags, "images", "specifications"}
                ),
            )


@model
def listing_event_load(t):
    def find_entry(event, list_path, field, value):
        return first(
            item for item in get_list(event, list_path) if get(item, field) == value
        )

    def get_listing_key(pair):
        link = t.link("inventory", get(pair[1], "Seller.Identifier"))
        return link and link.link_id, get(
            find_entry(pair[1], "Identification", "Type", "VIN"), "Value"
        )

    for (link_id, vin), events in group_by(
        t.json("listing_event"), get_listing_key
    ).items():
        file, latest = events[-1]
        if link_id and vin:
            yield (
                *(link_id, vin, file.file_id, len(events)),
                get(
                    find_entry(latest, "Identification", "Type", "StockNumber"), "Value"
                ),
                *[
                    get(
                        find_entry(latest, "PriceList", "Type", kind),
                        "Amount",
                        NUMERIC_TYPES,
                    )
                    for kind in ("DAP", "EGC")
                ],
                get(find_entry(latest, "Colours", "Location", "Exterior"), "Name"),
                get(last(get_list(latest, "OdometerReadings")), "Value", NUMERIC_TYPES),
                get(latest, "Specification.ReleaseDate.Year", int),
                *(
                    get(latest, "SaleStatus") == "For Sale",
                    bool(get_list(latest, "Certifications")),
                ),
            )


@model
def listing_option_enrichment(t):
    cache = group_by(t.json("option_lookup"), lambda pair: get(pair[1], "code"))
    for file, event in t.json("listing_event"):
        spec_code = get(event, "Specification.SpecificationCode") or None
        if spec_code and cache[spec_code]:
            cached_file, response = cache[spec_code][0]
            options = [
                r["equipmentname"]
                for r in get_list(response, "results")
                if get(r, "equipmentname")
            ]
            yield file.file_id, spec_code, "hit", cached_file.file_id, options
        else:
            yield file.file_id, spec_code, (
                "miss" if spec_code else "no_code"
            ), None, None


def group_lines_by_dealer(t, header_name):
    lines = [
        (file, line)
        for file in t.files("page_links")
        for _, line in parse_delimited(file.body, ",", header_name)
    ]
    return group_by(lines, lambda pair: pair[0].dealer_code)


@model
def inventory_page_link_merge(t):
    lines = group_lines_by_dealer(t, lambda name: name)
    for r in t.inventory_rows:
        for match_type, header, value in (
            ("vin", "VIN", r.vin),
            ("stock", "STOCK", r.stock_no),
        ):
            if match := last(
                pair
                for pair in lines[r.dealer_code]
                if value and pair[1].get(header) == value
            ):
                photo_url = match[1].get("SRP IMAGE URL", r.photo_urls)
                page_url = match[1].get("VDP URL")
                yield r.row_id, match_type, match[
                    0
                ].file_id, photo_url or None, page_url or None
                break
        else:
            yield r.row_id, "none", None, r.photo_urls or None, None


def group_lines_with_role_headers(t):
    patterns = {
        "vin": "vin",
        "stock": "stock",
        "page": "vdp.*url",
        "photo": "srp.*image.*url",
    }
    return group_lines_by_dealer(
        t,
        lambda name: first(
            role
            for role, pattern in patterns.items()
            if re.search(pattern, name.lower())
        ),
    )


def find_matching_lines(lines, vin, stock):
    lines_with_url = [
        (file, line) for file, line in lines if line.get("page") or line.get("photo")
    ]
    return [
        (f, x)
        for f, x in lines_with_url
        if (vin and x.get("vin") == vin) or (stock and x.get("stock") == stock)
    ]


@model
def inventory_page_link_update(t):
    lines = group_lines_with_role_headers(t)
    for dealer_code, inventory in apply_snapshots(t)[1].items():
        for (vin, _, stock_no, _), (row, _, _) in inventory.items():
            matches = find_matching_lines(lines[dealer_code], vin, stock_no)
            for file, line in matches[-1:]:
                yield row.row_id, line.get("page") or None, line.get(
                    "photo"
                ) or None, file.file_id, len(matches)


@model
def inventory_file_pickup(t):
    candidates = []
    for file in t.files("drop_listing"):
        name = file.path.rpartition("/")[2].lower()
        marker = first(marker for marker in ("_inventory_", "_vdp") if marker in name)
        if (
            marker
            and name.endswith(".csv")
            and t.link("inventory", name.split(marker)[0])
        ):
            runs = runs_covering(
                file.landed_at, timedelta(hours=1), timedelta(minutes=65)
            )
            candidates += [
                (run, name.split(marker)[0], marker, file.file_id) for run in runs
            ]
    for key, files in group_by(candidates, lambda candidate: candidate[:2]).items():
        latest_file_ids = {marker: file_id for _, _, marker, file_id in files}
        yield *key, latest_file_ids.get("_inventory_"), latest_file_ids.get(
            "_vdp"
        ), len(files)


def build_json_snapshots(t):
    """Yield each JSON feed file as (landed_at, feed_at, source, file_id, dealer_code, records by vehicle key)."""
    vehicles_by_file = group_by(inventory_json_format(t), lambda v: v[0])
    for file, document in t.json("stock_json"):
        match = re.fullmatch(r"(.*)_([0-9]{1,10})\.json", file.path.rpartition("/")[2])
        if (
            match
            and (raw_vehicles := get(document, "Inventory.listOfVehicles", list))
            is not None
        ):
            records = {}
            for v in vehicles_by_file[file.file_id]:
                identifiers = (
                    v[4],
                    v[5],
                    get(raw_vehicles[v[1] - 1], "VehicleInfo.Make"),
                    None,
                )
                records[v[4] or "", "", v[5] or "", ""] = (
                    "json",
                    *v[:2],
                    *identifiers,
                    v[6],
                    v[8],
                    None,
                    v[12],
                    v[10],
                )
            yield file.landed_at, datetime.fromtimestamp(
                int(match[2]), UTC
            ), "json", file.file_id, match[1], records


def build_csv_snapshots(t):
    parsed_fields = {
        row[0]: [row[index] for index in (7, 9, 5, 11, 10)]
        for row in inventory_csv_format(t)
    }
    for (*timestamps, dealer_code), rows in group_by(
        t.inventory_rows, lambda r: (r.landed_at, r.feed_at, r.dealer_code)
    ).items():
        records = {
            key: (
                "csv",
                r.row_id,
                1,
                r.vin,
                r.stock_no,
                r.make,
                r.model,
                *parsed_fields[r.row_id],
            )
            for key, r in index_by_vehicle(rows).items()
        }
        yield *timestamps, "csv", 0, dealer_code, records


def applied_lists(t, lists):
    """Apply snapshots in landing order, skipping stale snapshots and dealers without an inventory link.

    Return (link, vehicle key, latest record, latest feed time, first feed time, on-lot flag) for each vehicle.
    """
    latest_feed_at, vehicles = {}, {}
    for _, feed_at, _, _, dealer, records in sorted(
        lists, key=lambda snapshot: snapshot[:5]
    ):
        if (link := t.link("inventory", dealer)) and (
            dealer not in latest_feed_at or feed_at > latest_feed_at[dealer]
        ):
            latest_feed_at[dealer] = feed_at
            for key, record in records.items():
                vehicles[dealer, key] = (
                    link,
                    key,
                    record,
                    feed_at,
                    vehicles[dealer, key][4] if (dealer, key) in vehicles else feed_at,
                )
    return [
        (*vehicle, vehicle[3] == latest_feed_at[dealer])
        for (dealer, _), vehicle in vehicles.items()
    ]


@model
def inventory_json_load(t):
    for link, key, record, *timestamps, on_lot in applied_lists(
        t, build_json_snapshots(t)
    ):
        yield link.link_id, key[0], key[2], *timestamps, record[8], record[7], on_lot


@model
def inventory_all_feeds_load(t):
    vehicles = [
        (link, r, on_lot)
        for link, _, r, _, _, on_lot in applied_lists(
            t, [*build_csv_snapshots(t), *build_json_snapshots(t)]
        )
    ]
    events = {file.file_id: event for file, event in t.json("listing_event")}
    options_by_file = {r[0]: r[4] for r in listing_option_enrichment(t)}
    for (
        link_id,
        vin,
        file_id,
        _,
        stock_no,
        list_price,
        _,
        colour,
        _,
        year,
        on_lot,
        _,
    ) in listing_event_load(t):
        make_model = [
            get(events[file_id], f"Specification.{field}")
            for field in ("Make", "Model")
        ]
        record = (
            "market",
            file_id,
            1,
            vin,
            stock_no,
            *make_model,
            year,
            list_price,
            colour,
            options_by_file[file_id],
            None,
        )
        vehicles.append((t.link_by_id(link_id), record, on_lot))
    lines = group_lines_with_role_headers(t)
    for (
        link,
        (
            *lineage,
            vin,
            stock_no,
            make,
            model_name,
            year,
            list_price,
            colour,
            options,
            photo,
        ),
        on_lot,
    ) in vehicles:
        line = last(
            line
            for _, line in find_matching_lines(lines[link.dealer_code], vin, stock_no)
        ) or {"photo": photo}
        fields = [
            text or None
            for text in (
                vin,
                stock_no,
                make,
                model_name,
                colour,
                line.get("photo"),
                line.get("page"),
            )
        ]
        yield *lineage, link.link_id, *fields[:4], year, list_price, fields[
            4
        ], options or [], *fields[5:], on_lot


@model
def inventory_legacy_id_join(t):
    legacy_lookup = {
        (entry.dealer_code, entry.vin): entry for entry in t.legacy_ids if entry.vin
    }
    dealer_by_row_id = {row.row_id: row.dealer_code for row in t.inventory_rows}
    for product, row_id, export_id, vin, stock_no, list_price in inventory_syndication(
        t
    ):
        dealer_code = dealer_by_row_id[row_id]
        result = ("not_needed", None, export_id)
        if product == "merch" and t.link("inventory", dealer_code).partner == "mica":
            entry = legacy_lookup.get((dealer_code, vin))
            result = (
                ("matched", entry.entry_id, entry.legacy_id or None)
                if entry
                else ("unmatched", None, None)
            )
        yield product, row_id, vin, stock_no, list_price, *result


@model
def listing_page_link_lookup(t):
    latest_files = {
        file.dealer_code: file for file in t.files("page_links") if file.body
    }
    for file, event in t.json("listing_event"):
        dealer, ids = get(event, "Seller.Identifier"), get_list(event, "Identification")
        vin, stock_no = (
            get(first(x for x in ids if get(x, "Type") == kind), "Value")
            for kind in ("VIN", "StockNumber")
        )
        if vin and t.link("inventory", dealer):
            lines = [
                line
                for _, line in parse_delimited(
                    dealer in latest_files and latest_files[dealer].body,
                    ",",
                    lambda name: name,
                )
            ]
            match = first(
                (
                    x
                    for x in lines
                    if x.get("VIN") == vin or (stock_no and x.get("STOCK") == stock_no)
                ),
                {},
            )
            urls = [match.get(name) or None for name in ("SRP IMAGE URL", "VDP URL")]
            yield file.file_id, dealer, vin, (
                latest_files[dealer].file_id if match else None
            ), *urls
