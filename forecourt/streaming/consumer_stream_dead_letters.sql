-- The consumer rows that break a rule, with all the rules that they break.
WITH accounts AS (
    SELECT DISTINCT dealer_code, account_id, true AS known FROM dealer_links WHERE domain = 'cdp'
), checked AS (
    SELECT DISTINCT
        file_id, line_no, dealer_code, customer_id,
        if(product IN ('sales', 'service'), [], ['unknown_product'])
        || if(customer_id <> '', [], ['no_customer_id'])
        || if(phone <> '' OR email <> '', [], ['no_contact'])
        || if(known, [], ['unknown_dealer']) AS reasons
    FROM consumer_rows LEFT JOIN accounts USING (dealer_code, account_id)
)
SELECT * FROM checked WHERE reasons <> []
