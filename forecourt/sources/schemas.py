"""Schema definitions for the raw tables."""

_OP_CODES_SCHEMA = "array<struct<op_code:string, op_desc:string>>"
_LOG_LINES_SCHEMA = "log_id bigint, logged_at timestamp, log_group string, log_stream string, message string"
_FILES_SCHEMA = "file_id bigint, landed_at timestamp, feed string, dealer_code string, path string, body string"

SCHEMAS = {
    "dealer_links": """
        link_id bigint, dealer_id bigint, dealer_name string, domain string, partner string, dealer_code string,
        is_active boolean, active_sales boolean, active_chat boolean, time_zone string, account_id string,
        metadata string, op_codes array<struct<service_type:string, op_code:string>>, created_at timestamp""",
    "ro_lines": """
        file_id bigint, line_no int, landed_at timestamp, dealer_code string, ro_no string, open_date string,
        close_date string, advisor string, ro_total string, comments string, customer_no string, first_name string,
        last_name string, email string, zip string, phones string, vin string, make string, model string,
        model_year string, mileage string, op_code string, op_desc string""",
    "deal_records": """
        file_id bigint, record_no int, landed_at timestamp, dealer_code string, deal_id string,
        contract_date string, delivery_date string, promised_date string,
        payment struct<payment_type:string, frequency:string, term:int, days_to_first:int,
            amount_financed:double, apr:double>,
        vehicles array<struct<vin:string, make:string, model:string, model_year:int, stock_type:string,
            odometer:int, prices:array<struct<price_type:string, amount:double>>, adjustments:array<double>>>,
        trade_ins array<struct<vin:string, cash_value:double, payoff:double>>,
        products array<struct<name:string, disclosure_type:string, price:double>>,
        customers array<struct<party_role:string, customer_type:string, customer_no:string, first_name:string,
            last_name:string, emails:array<string>, phones:array<struct<phone_type:string, phone_no:string>>,
            email_marketing:string, sms_marketing:string>>""",
    "appointment_messages": f"""
        message_id bigint, landed_at timestamp, dealer_code string, appointment_no string, trans_type string,
        sent_at timestamp, slot_date string, slot_time string, customer_no string, last_name string, vin string,
        converted_ro_no string, op_codes {_OP_CODES_SCHEMA},
        contracts array<struct<contract_no:string, contract_name:string, expiration_miles:string>>""",
    "inventory_rows": """
        row_id bigint, landed_at timestamp, dealer_code string, feed_at timestamp, vin string, stock_no string,
        stock_condition string, model_year string, make string, model string, odometer string,
        advertised_price string, drive_away_price string, colour string, certified string, photo_urls string,
        spec_codes string, comments string""",
    "lead_records": """
        message_id bigint, landed_at timestamp, dealer_code string, crm_lead_id string, crm_consumer_id string,
        merged_ids array<string>, lead_time string, origin string, lead_status string, lead_source string,
        lead_comment string, first_name string, last_name string, email string, phone string, home_phone string,
        city string, postal_code string, email_optin boolean, sms_optin boolean,
        vehicles array<struct<vin:string, stock_no:string, make:string, model:string, model_year:string>>,
        salespersons array<struct<salesperson_id:string, name:string, is_primary:boolean>>, metadata string""",
    "lead_changes": """
        message_id bigint, landed_at timestamp, dealer_code string, crm_lead_id string, kind string,
        payload string""",
    "consumer_rows": """
        file_id bigint, line_no int, landed_at timestamp, dealer_code string, product string, account_id string,
        customer_id string, first_name string, last_name string, phone string, email string, email_optin string,
        sms_optin string, address_1 string, city string, zip string, record_date string, crm_lead_id string,
        dms_consumer_id string, vendor_name string""",
    "privacy_messages": """
        message_id bigint, landed_at timestamp, dealer_code string, ext_consumer_id string, kind string,
        request_type string, requested_at timestamp, completed boolean""",
    "booking_requests": """
        request_id bigint, landed_at timestamp, link_id bigint, kind string, appointment_ref string,
        service_type string, timeslot string, duration_minutes int, first_name string, last_name string,
        email string, phone string, vin string, model_year string, make string, model string""",
    "service_logs": _LOG_LINES_SCHEMA,
    "landed_files": _FILES_SCHEMA,
    "partner_files": _FILES_SCHEMA,
    "api_logs": _LOG_LINES_SCHEMA,
    "imported_orders": """
        import_id bigint, landed_at timestamp, dealer_code string, source string, ro_no string, opened_at timestamp,
        closed_at timestamp, total_amount double, warranty boolean, details string, vin string, make string,
        model_year string, mileage int, consumer_name string, email string, cell_phone string, zip string,
        email_optin boolean, phone_optin boolean""",
    "legacy_ids": "entry_id bigint, landed_at timestamp, dealer_code string, vin string, legacy_id string",
}

# Feeds that land in `partner_files`; all others land in `landed_files`.
PARTNER_FEEDS = frozenset(
    """sale_history sale_bundle sale_set sale_import_full lead_flat lead_detail lead_poll lead_event lead_history
    update_flat update_detail update_agent update_roles""".split()
)


def landing_table(feed: str) -> str:
    return "partner_files" if feed in PARTNER_FEEDS else "landed_files"
