-- Business keys that landed more than once per feed: rows, files, distinct
-- payloads (all feed columns as landed text, NULL equal to NULL) and
-- distinct updated_at texts. The key is the first column trimmed, with
-- empty text, NULL and null read as NULL; NULL keys form one group.
SELECT 'customers' AS feed,
       CASE WHEN trim(customer_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id) END AS business_key,
       count(*) AS rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT row(customer_id, customer_type, first_name, last_name, organization_name, email,
               phone_number, tax_identifier, risk_profile, kyc_status, created_at, updated_at)) AS distinct_payloads,
       count(DISTINCT updated_at) AS distinct_updated_at
FROM raw_customers
GROUP BY business_key
HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS feed,
       CASE WHEN trim(account_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(account_id) END AS business_key,
       count(*) AS rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT row(account_id, customer_id, account_number, account_type, account_status, base_currency,
               opened_date, closed_date, advisor_code, created_at, updated_at)) AS distinct_payloads,
       count(DISTINCT updated_at) AS distinct_updated_at
FROM raw_accounts
GROUP BY business_key
HAVING count(*) > 1
UNION ALL
SELECT 'securities' AS feed,
       CASE WHEN trim(security_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(security_id) END AS business_key,
       count(*) AS rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT row(security_id, security_symbol, security_name, isin_code, security_type, asset_class,
               exchange_code, currency, face_value, coupon_rate, maturity_date, created_at,
               updated_at)) AS distinct_payloads,
       count(DISTINCT updated_at) AS distinct_updated_at
FROM raw_securities
GROUP BY business_key
HAVING count(*) > 1
UNION ALL
SELECT 'trades' AS feed,
       CASE WHEN trim(trade_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_id) END AS business_key,
       count(*) AS rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT row(trade_id, account_id, security_id, trade_date, settlement_date, trade_type,
               quantity, trade_price, brokerage_rate, tax_rate, exchange_fee, trade_currency,
               trade_status, created_at, updated_at)) AS distinct_payloads,
       count(DISTINCT updated_at) AS distinct_updated_at
FROM raw_trades
GROUP BY business_key
HAVING count(*) > 1
UNION ALL
SELECT 'cash_transactions' AS feed,
       CASE WHEN trim(cash_transaction_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(cash_transaction_id) END AS business_key,
       count(*) AS rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT row(cash_transaction_id, account_id, transaction_date, transaction_type, amount, currency,
               reference_number, transaction_status, fee_amount, created_at, updated_at)) AS distinct_payloads,
       count(DISTINCT updated_at) AS distinct_updated_at
FROM raw_cash_transactions
GROUP BY business_key
HAVING count(*) > 1
UNION ALL
SELECT 'market_prices' AS feed,
       CASE WHEN trim(price_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(price_id) END AS business_key,
       count(*) AS rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT row(price_id, security_id, price_date, open_price, high_price, low_price,
               close_price, adjusted_close_price, price_currency, fx_rate_to_base, created_at, updated_at)) AS distinct_payloads,
       count(DISTINCT updated_at) AS distinct_updated_at
FROM raw_market_prices
GROUP BY business_key
HAVING count(*) > 1
