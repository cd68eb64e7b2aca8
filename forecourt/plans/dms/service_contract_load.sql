-- Each appointment's service contracts as first mentioned.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), mentions AS (
    SELECT *, unnest(contracts) AS contract, generate_subscripts(contracts, 1) AS place
    FROM (SELECT DISTINCT * FROM appointment_messages WHERE appointment_no <> '')
)
SELECT
    link_id, appointment_no, contract.contract_no, contract.contract_name, contract.expiration_miles, message_id,
    count(*) OVER same_contract - 1 AS skipped
FROM mentions JOIN links USING (dealer_code)
WHERE coalesce(contract.contract_no, contract.contract_name, contract.expiration_miles) IS NOT NULL
WINDOW same_contract AS (PARTITION BY link_id, appointment_no, contract.contract_no)
QUALIFY (landed_at, message_id, place) = min((landed_at, message_id, place)) OVER same_contract
