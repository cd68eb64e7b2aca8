-- The distinct deals, vehicles and customers of each dealer's daily pull.
WITH records AS (
    SELECT
        file_id, record_no, dealer_code, deal_id,
        timezone('UTC', landed_at)::DATE AS pull_date,
        vehicles[-1].vin AS vin,
        list_filter(customers, lambda c: c.party_role = 'BUYER')[1].customer_no AS buyer,
        list_filter(customers, lambda c: c.party_role IN ('COBUYER', 'CO_BUYER'))[1].customer_no AS cobuyer
    FROM deal_records
), keys AS (
    SELECT DISTINCT
        file_id, record_no, dealer_code, pull_date,
        unnest(['deal', 'vehicle', 'customer', 'customer']) AS kind,
        unnest([deal_id, vin, buyer, nullif(cobuyer, '0')]) AS lookup_key
    FROM records
    WHERE deal_id <> '' AND vin <> '' AND buyer <> ''
)
SELECT dealer_code, pull_date, kind, lookup_key, count(*) AS records
FROM keys
WHERE lookup_key <> ''
GROUP BY ALL
