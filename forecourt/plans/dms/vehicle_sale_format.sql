-- Each deal record as a flat vehicle sale.
WITH deals AS (
    SELECT DISTINCT
        *,
        vehicles[-1] AS vehicle,
        coalesce(list_filter(products, lambda p: upper(p.disclosure_type) = 'SERVICE_CONTRACT'), []) AS contracts,
        list_filter(customers, lambda c: c.party_role = 'BUYER')[1] AS buyer,
        list_filter(customers, lambda c: c.party_role IN ('COBUYER', 'CO_BUYER'))[1] AS cobuyer
    FROM deal_records
)
SELECT
    file_id,
    record_no,
    TRY_CAST(regexp_extract(contract_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS sale_date,
    coalesce(
        TRY_CAST(regexp_extract(delivery_date, '^\d{4}-\d\d-\d\d$') AS DATE),
        TRY_CAST(regexp_extract(promised_date, '^\d{4}-\d\d-\d\d$') AS DATE)
    ) AS delivery_date,
    vehicle.vin,
    vehicle.odometer AS mileage,
    CASE upper(vehicle.stock_type) WHEN 'NEW' THEN 'N' WHEN 'USED' THEN 'U' END AS new_or_used,
    [p.amount FOR p IN vehicle.prices IF upper(p.price_type) = 'RETAIL_PRICE' AND p.amount <> 0][-1] AS listed_price,
    [p.amount FOR p IN vehicle.prices IF upper(p.price_type) = 'MSRP' AND p.amount <> 0][-1] AS msrp,
    CASE WHEN vehicle IS NOT NULL THEN coalesce(list_sum(vehicle.adjustments), 0) END AS adjustment,
    trade_ins[1].cash_value AS trade_in_value,
    trade_ins[1].payoff AS trade_payoff,
    [contract.name FOR contract IN contracts] AS contract_names,
    len(contracts) > 0 AS has_service_contract,
    CASE WHEN upper(buyer.customer_type) IS DISTINCT FROM 'BUSINESS' THEN buyer.customer_no END AS buyer_no,
    CASE WHEN upper(cobuyer.customer_type) IS DISTINCT FROM 'BUSINESS' THEN cobuyer.customer_no END AS cobuyer_no
FROM deals
