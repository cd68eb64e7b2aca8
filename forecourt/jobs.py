"""Re-exports all jobs. See `forecourt.plans` for their shared parameters."""

from forecourt.plans.booking.bookings import (
    booking_load,
    booking_reconcile,
    booking_search,
)
from forecourt.plans.booking.vendor import op_code_coverage_gaps, open_timeslots
from forecourt.plans.cdp.consumers import (
    consumer_audit_log,
    consumer_file_batching,
    consumer_load,
)
from forecourt.plans.cdp.enrichment import (
    sales_consumer_enrichment,
    service_consumer_enrichment,
)
from forecourt.plans.cdp.pii_export import pii_outbound_export
from forecourt.plans.cdp.privacy import (
    privacy_request_completion,
    privacy_request_handling,
    privacy_response_export,
)
from forecourt.plans.cdp.profiles import (
    identity_match_load,
    score_summary_batching,
    score_syndication,
    score_update,
)
from forecourt.plans.crm.activities import lead_activity_load
from forecourt.plans.crm.all_feeds import lead_all_feeds_load
from forecourt.plans.crm.consumers import (
    consumer_alias_groups,
    crm_consumer_patch,
    crm_consumer_upsert,
)
from forecourt.plans.crm.exports import (
    appointment_adf_export,
    lead_adf_export,
    lead_brand_adf_export,
    lead_webhook_payloads,
)
from forecourt.plans.crm.lead_events import (
    historical_lead_load,
    lead_event_apply,
    lead_event_format,
)
from forecourt.plans.crm.lead_formats import (
    lead_json_format,
    lead_reference_join,
    lead_versioned_format,
    lead_xml_format,
)
from forecourt.plans.crm.lead_updates import lead_update_apply, lead_update_screen
from forecourt.plans.crm.leads import lead_duplicate_screen, lead_load
from forecourt.plans.crm.marketplace import (
    market_lead_format,
    market_lead_load,
    market_lead_person_match,
    market_lead_vehicle_match,
)
from forecourt.plans.crm.polls import polled_lead_load
from forecourt.plans.crm.search import (
    crm_consumer_search,
    lead_activity_search,
    lead_lookup,
    lead_search,
    lead_status_lookup,
)
from forecourt.plans.dealers import dealer_config_pages
from forecourt.plans.dms.all_feeds import (
    appointment_all_feeds_load,
    repair_order_all_feeds_load,
    vehicle_sale_all_feeds_load,
)
from forecourt.plans.dms.appointments import appointment_load, service_contract_load
from forecourt.plans.dms.bundles import (
    appointment_bundle_format,
    repair_order_bundle_format,
    vehicle_sale_bundle_format,
)
from forecourt.plans.dms.customers import (
    customer_lookup,
    customer_optin_backfill,
    customer_optin_requests,
)
from forecourt.plans.dms.deals import deal_lookup_keys, vehicle_sale_format
from forecourt.plans.dms.file_sets import (
    appointment_set_merge,
    file_set_completeness,
    file_set_orphans,
    repair_order_set_merge,
    vehicle_sale_set_merge,
)
from forecourt.plans.dms.history import (
    historical_backfill_plan,
    history_file_split,
    history_json_split,
)
from forecourt.plans.dms.history_exports import (
    appointment_history_format,
    repair_order_history_format,
    vehicle_sale_history_format,
)
from forecourt.plans.dms.json_feeds import (
    appointment_json_format,
    repair_order_json_format,
)
from forecourt.plans.dms.onboarding import dealer_onboarding
from forecourt.plans.dms.op_codes import repair_order_op_code_load
from forecourt.plans.dms.order_imports import repair_order_import_copy
from forecourt.plans.dms.order_lines import repair_order_lines_format
from forecourt.plans.dms.payments import deal_payment_schedule
from forecourt.plans.dms.repair_orders import (
    repair_order_lineage,
    repair_order_load,
    repair_order_replay,
)
from forecourt.plans.dms.sale_imports import sale_import_buyer_copy, sale_import_copy
from forecourt.plans.dms.sales import deal_consumer_load, vehicle_sale_load
from forecourt.plans.dms.search import (
    appointment_conversion,
    appointment_search,
    repair_order_search,
    vehicle_sale_search,
)
from forecourt.plans.dms.xml_feeds import (
    appointment_xml_format,
    repair_order_xml_format,
    vehicle_sale_xml_format,
)
from forecourt.plans.dms.zone_loads import (
    appointment_zone_load,
    repair_order_zone_load,
    sale_contract_terms_load,
    vehicle_sale_zone_load,
)
from forecourt.plans.inventory.all_feeds import inventory_all_feeds_load
from forecourt.plans.inventory.exports import (
    inventory_export,
    inventory_legacy_id_join,
    inventory_syndication,
)
from forecourt.plans.inventory.flat_feeds import inventory_flat_format
from forecourt.plans.inventory.listings import (
    listing_event_load,
    listing_option_enrichment,
)
from forecourt.plans.inventory.page_links import (
    inventory_page_link_merge,
    inventory_page_link_update,
    listing_page_link_lookup,
)
from forecourt.plans.inventory.pickup import inventory_file_pickup
from forecourt.plans.inventory.snapshots import (
    inventory_json_load,
    inventory_search,
    inventory_snapshot_load,
)
from forecourt.plans.inventory.stock_formats import (
    inventory_csv_format,
    inventory_json_format,
    inventory_xml_to_csv,
)
from forecourt.plans.monitoring.logs import (
    credential_redaction,
    failed_message_replay,
    failed_request_replay,
)
from forecourt.plans.monitoring.reconciliation import (
    feed_schema_check,
    source_table_reconciliation,
    vehicle_sale_reconciliation,
)
from forecourt.plans.monitoring.silence import (
    missing_data_report,
    missing_files_report,
    missing_weekly_summary,
    stale_exports_report,
    unanswered_pii_files,
)
from forecourt.streaming.alerts import support_alert_stream
from forecourt.streaming.changes import (
    appointment_change_event_stream,
    load_change_event_stream,
    sale_change_event_stream,
)
from forecourt.streaming.consumers import consumer_stream_dead_letters
from forecourt.streaming.crm import activity_event_stream, lead_stream_dedupe
from forecourt.streaming.dms import appointment_stream_load, repair_order_stream_load
from forecourt.streaming.inventory import inventory_stream_load

__all__ = [
    "activity_event_stream",
    "appointment_adf_export",
    "appointment_all_feeds_load",
    "appointment_bundle_format",
    "appointment_change_event_stream",
    "appointment_conversion",
    "appointment_history_format",
    "appointment_json_format",
    "appointment_load",
    "appointment_search",
    "appointment_set_merge",
    "appointment_stream_load",
    "appointment_xml_format",
    "appointment_zone_load",
    "booking_load",
    "booking_reconcile",
    "booking_search",
    "consumer_alias_groups",
    "consumer_audit_log",
    "consumer_file_batching",
    "consumer_load",
    "consumer_stream_dead_letters",
    "credential_redaction",
    "crm_consumer_patch",
    "crm_consumer_search",
    "crm_consumer_upsert",
    "customer_lookup",
    "customer_optin_backfill",
    "customer_optin_requests",
    "deal_consumer_load",
    "deal_lookup_keys",
    "deal_payment_schedule",
    "dealer_config_pages",
    "dealer_onboarding",
    "failed_message_replay",
    "failed_request_replay",
    "feed_schema_check",
    "file_set_completeness",
    "file_set_orphans",
    "historical_backfill_plan",
    "historical_lead_load",
    "history_file_split",
    "history_json_split",
    "identity_match_load",
    "inventory_all_feeds_load",
    "inventory_csv_format",
    "inventory_export",
    "inventory_file_pickup",
    "inventory_flat_format",
    "inventory_json_format",
    "inventory_json_load",
    "inventory_legacy_id_join",
    "inventory_page_link_merge",
    "inventory_page_link_update",
    "inventory_search",
    "inventory_snapshot_load",
    "inventory_stream_load",
    "inventory_syndication",
    "inventory_xml_to_csv",
    "lead_activity_load",
    "lead_activity_search",
    "lead_adf_export",
    "lead_all_feeds_load",
    "lead_brand_adf_export",
    "lead_duplicate_screen",
    "lead_event_apply",
    "lead_event_format",
    "lead_json_format",
    "lead_load",
    "lead_lookup",
    "lead_reference_join",
    "lead_search",
    "lead_status_lookup",
    "lead_stream_dedupe",
    "lead_update_apply",
    "lead_update_screen",
    "lead_versioned_format",
    "lead_webhook_payloads",
    "lead_xml_format",
    "listing_event_load",
    "listing_option_enrichment",
    "listing_page_link_lookup",
    "load_change_event_stream",
    "market_lead_format",
    "market_lead_load",
    "market_lead_person_match",
    "market_lead_vehicle_match",
    "missing_data_report",
    "missing_files_report",
    "missing_weekly_summary",
    "op_code_coverage_gaps",
    "open_timeslots",
    "pii_outbound_export",
    "polled_lead_load",
    "privacy_request_completion",
    "privacy_request_handling",
    "privacy_response_export",
    "repair_order_all_feeds_load",
    "repair_order_bundle_format",
    "repair_order_history_format",
    "repair_order_import_copy",
    "repair_order_json_format",
    "repair_order_lineage",
    "repair_order_lines_format",
    "repair_order_load",
    "repair_order_op_code_load",
    "repair_order_replay",
    "repair_order_search",
    "repair_order_set_merge",
    "repair_order_stream_load",
    "repair_order_xml_format",
    "repair_order_zone_load",
    "sale_change_event_stream",
    "sale_contract_terms_load",
    "sale_import_buyer_copy",
    "sale_import_copy",
    "sales_consumer_enrichment",
    "score_summary_batching",
    "score_syndication",
    "score_update",
    "service_consumer_enrichment",
    "service_contract_load",
    "source_table_reconciliation",
    "stale_exports_report",
    "support_alert_stream",
    "unanswered_pii_files",
    "vehicle_sale_all_feeds_load",
    "vehicle_sale_bundle_format",
    "vehicle_sale_format",
    "vehicle_sale_history_format",
    "vehicle_sale_load",
    "vehicle_sale_reconciliation",
    "vehicle_sale_search",
    "vehicle_sale_set_merge",
    "vehicle_sale_xml_format",
    "vehicle_sale_zone_load",
]
