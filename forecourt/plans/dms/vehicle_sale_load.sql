-- One sale per link, VIN and date, whose later versions fill the gaps of earlier ones.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), records AS (
    SELECT
        file_id, record_no, dealer_code, deal_id, payment.payment_type, payment.amount_financed, payment.apr,
        (landed_at, file_id, record_no) AS arrival,
        vehicles[-1].vin AS vin,
        TRY_CAST(regexp_extract(contract_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS sale_date,
        trade_ins[1].cash_value AS trade_in_value,
        list_filter(products, lambda p: upper(p.disclosure_type) = 'SERVICE_CONTRACT')[1] AS contract
    FROM deal_records
    QUALIFY row_number() OVER (PARTITION BY file_id, dealer_code, vin, sale_date ORDER BY record_no) = 1
), sales AS (
    SELECT
        link_id,
        first(file_id ORDER BY arrival) AS file_id,
        first(record_no ORDER BY arrival) AS record_no,
        vin,
        sale_date,
        last(deal_id ORDER BY arrival) FILTER (deal_id IS NOT NULL) AS deal_id,
        last(payment_type ORDER BY arrival) FILTER (payment_type IS NOT NULL) AS payment_type,
        last(amount_financed ORDER BY arrival) FILTER (amount_financed IS NOT NULL) AS amount_financed,
        last(apr ORDER BY arrival) FILTER (apr IS NOT NULL) AS apr,
        last(trade_in_value ORDER BY arrival) FILTER (trade_in_value IS NOT NULL) AS trade_in_value,
        first(contract.name ORDER BY arrival) FILTER (contract IS NOT NULL) AS contract_name,
        count(*) AS versions
    FROM records JOIN links USING (dealer_code)
    GROUP BY link_id, vin, sale_date, CASE WHEN vin IS NULL OR sale_date IS NULL THEN arrival END
)
SELECT * FROM sales
