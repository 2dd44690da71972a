-- Per feed and landing day: files, parsed rows with an updated_at, the
-- largest delay from record update to file arrival in hours, and rows
-- delayed over a day. Parsing is that of the bronze loads; a row with any
-- strict field that does not convert is left out.
WITH customers_text AS (
    SELECT source_file,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS v_created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS v_updated_at
    FROM raw_customers
),
accounts_text AS (
    SELECT source_file,
        CASE WHEN trim(opened_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(opened_date) END AS v_opened_date,
        CASE WHEN trim(closed_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(closed_date) END AS v_closed_date,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS v_created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS v_updated_at
    FROM raw_accounts
),
securities_text AS (
    SELECT source_file,
        CASE WHEN trim(face_value) IN ('', 'NULL', 'null') THEN NULL ELSE trim(face_value) END AS v_face_value,
        CASE WHEN trim(coupon_rate) IN ('', 'NULL', 'null') THEN NULL ELSE trim(coupon_rate) END AS v_coupon_rate,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS v_created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS v_updated_at
    FROM raw_securities
),
trades_text AS (
    SELECT source_file,
        CASE WHEN trim(trade_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_date) END AS v_trade_date,
        CASE WHEN trim(settlement_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(settlement_date) END AS v_settlement_date,
        CASE WHEN trim(quantity) IN ('', 'NULL', 'null') THEN NULL ELSE trim(quantity) END AS v_quantity,
        CASE WHEN trim(trade_price) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_price) END AS v_trade_price,
        CASE WHEN trim(brokerage_rate) IN ('', 'NULL', 'null') THEN NULL ELSE trim(brokerage_rate) END AS v_brokerage_rate,
        CASE WHEN trim(tax_rate) IN ('', 'NULL', 'null') THEN NULL ELSE trim(tax_rate) END AS v_tax_rate,
        CASE WHEN trim(exchange_fee) IN ('', 'NULL', 'null') THEN NULL ELSE trim(exchange_fee) END AS v_exchange_fee,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS v_created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS v_updated_at
    FROM raw_trades
),
cash_transactions_text AS (
    SELECT source_file,
        CASE WHEN trim(transaction_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(transaction_date) END AS v_transaction_date,
        CASE WHEN trim(amount) IN ('', 'NULL', 'null') THEN NULL ELSE trim(amount) END AS v_amount,
        CASE WHEN trim(fee_amount) IN ('', 'NULL', 'null') THEN NULL ELSE trim(fee_amount) END AS v_fee_amount,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS v_created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS v_updated_at
    FROM raw_cash_transactions
),
market_prices_text AS (
    SELECT source_file,
        CASE WHEN trim(price_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(price_date) END AS v_price_date,
        CASE WHEN trim(open_price) IN ('', 'NULL', 'null') THEN NULL ELSE trim(open_price) END AS v_open_price,
        CASE WHEN trim(high_price) IN ('', 'NULL', 'null') THEN NULL ELSE trim(high_price) END AS v_high_price,
        CASE WHEN trim(low_price) IN ('', 'NULL', 'null') THEN NULL ELSE trim(low_price) END AS v_low_price,
        CASE WHEN trim(close_price) IN ('', 'NULL', 'null') THEN NULL ELSE trim(close_price) END AS v_close_price,
        CASE WHEN trim(adjusted_close_price) IN ('', 'NULL', 'null') THEN NULL ELSE trim(adjusted_close_price) END AS v_adjusted_close_price,
        CASE WHEN trim(fx_rate_to_base) IN ('', 'NULL', 'null') THEN NULL ELSE trim(fx_rate_to_base) END AS v_fx_rate_to_base,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS v_created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS v_updated_at
    FROM raw_market_prices
),
checked AS (
    SELECT source_file,
          CASE WHEN (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)
               THEN try_strptime(v_updated_at, '%m/%d/%Y %H:%M') END AS updated_at,
          (v_created_at IS NOT NULL AND NOT (regexp_full_match(v_created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_created_at, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_updated_at IS NOT NULL AND NOT (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)) AS failed
    FROM customers_text
    UNION ALL
    SELECT source_file,
          CASE WHEN (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)
               THEN try_strptime(v_updated_at, '%m/%d/%Y %H:%M') END AS updated_at,
          (v_opened_date IS NOT NULL AND NOT (regexp_full_match(v_opened_date, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(v_opened_date, '%m/%d/%Y') IS NOT NULL))
          OR (v_closed_date IS NOT NULL AND NOT (regexp_full_match(v_closed_date, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(v_closed_date, '%m/%d/%Y') IS NOT NULL))
          OR (v_created_at IS NOT NULL AND NOT (regexp_full_match(v_created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_created_at, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_updated_at IS NOT NULL AND NOT (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)) AS failed
    FROM accounts_text
    UNION ALL
    SELECT source_file,
          CASE WHEN (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)
               THEN try_strptime(v_updated_at, '%m/%d/%Y %H:%M') END AS updated_at,
          (v_face_value IS NOT NULL AND NOT TRY_CAST(v_face_value AS DECIMAL(18,4)) IS NOT NULL)
          OR (v_coupon_rate IS NOT NULL AND NOT TRY_CAST(v_coupon_rate AS DECIMAL(10,4)) IS NOT NULL)
          OR (v_created_at IS NOT NULL AND NOT (regexp_full_match(v_created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_created_at, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_updated_at IS NOT NULL AND NOT (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)) AS failed
    FROM securities_text
    UNION ALL
    SELECT source_file,
          CASE WHEN (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)
               THEN try_strptime(v_updated_at, '%m/%d/%Y %H:%M') END AS updated_at,
          (v_trade_date IS NOT NULL AND NOT (regexp_full_match(v_trade_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_trade_date, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_settlement_date IS NOT NULL AND NOT (regexp_full_match(v_settlement_date, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(v_settlement_date, '%m/%d/%Y') IS NOT NULL))
          OR (v_quantity IS NOT NULL AND NOT TRY_CAST(v_quantity AS DECIMAL(18,4)) IS NOT NULL)
          OR (v_trade_price IS NOT NULL AND NOT TRY_CAST(v_trade_price AS DECIMAL(18,6)) IS NOT NULL)
          OR (v_brokerage_rate IS NOT NULL AND NOT TRY_CAST(v_brokerage_rate AS DECIMAL(10,6)) IS NOT NULL)
          OR (v_tax_rate IS NOT NULL AND NOT TRY_CAST(v_tax_rate AS DECIMAL(10,6)) IS NOT NULL)
          OR (v_exchange_fee IS NOT NULL AND NOT TRY_CAST(v_exchange_fee AS DECIMAL(18,4)) IS NOT NULL)
          OR (v_created_at IS NOT NULL AND NOT (regexp_full_match(v_created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_created_at, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_updated_at IS NOT NULL AND NOT (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)) AS failed
    FROM trades_text
    UNION ALL
    SELECT source_file,
          CASE WHEN (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)
               THEN try_strptime(v_updated_at, '%m/%d/%Y %H:%M') END AS updated_at,
          (v_transaction_date IS NOT NULL AND NOT (regexp_full_match(v_transaction_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_transaction_date, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_amount IS NOT NULL AND NOT TRY_CAST(v_amount AS DECIMAL(18,4)) IS NOT NULL)
          OR (v_fee_amount IS NOT NULL AND NOT TRY_CAST(v_fee_amount AS DECIMAL(18,4)) IS NOT NULL)
          OR (v_created_at IS NOT NULL AND NOT (regexp_full_match(v_created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_created_at, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_updated_at IS NOT NULL AND NOT (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)) AS failed
    FROM cash_transactions_text
    UNION ALL
    SELECT source_file,
          CASE WHEN (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)
               THEN try_strptime(v_updated_at, '%m/%d/%Y %H:%M') END AS updated_at,
          (v_price_date IS NOT NULL AND NOT ((regexp_full_match(v_price_date, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(v_price_date, '%m/%d/%Y') IS NOT NULL)
                 OR (regexp_full_match(v_price_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(v_price_date, '%Y-%m-%d') IS NOT NULL)))
          OR (v_open_price IS NOT NULL AND NOT TRY_CAST(v_open_price AS DECIMAL(18,6)) IS NOT NULL)
          OR (v_high_price IS NOT NULL AND NOT TRY_CAST(v_high_price AS DECIMAL(18,6)) IS NOT NULL)
          OR (v_low_price IS NOT NULL AND NOT TRY_CAST(v_low_price AS DECIMAL(18,6)) IS NOT NULL)
          OR (v_close_price IS NOT NULL AND NOT TRY_CAST(v_close_price AS DECIMAL(18,6)) IS NOT NULL)
          OR (v_adjusted_close_price IS NOT NULL AND NOT TRY_CAST(v_adjusted_close_price AS DECIMAL(18,6)) IS NOT NULL)
          OR (v_fx_rate_to_base IS NOT NULL AND NOT TRY_CAST(v_fx_rate_to_base AS DECIMAL(18,8)) IS NOT NULL)
          OR (v_created_at IS NOT NULL AND NOT (regexp_full_match(v_created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_created_at, '%m/%d/%Y %H:%M') IS NOT NULL))
          OR (v_updated_at IS NOT NULL AND NOT (regexp_full_match(v_updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(v_updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)) AS failed
    FROM market_prices_text
),
delays AS (
    SELECT l.feed_name, CAST(l.modified_at AS DATE) AS landing_day, c.source_file,
           (epoch_us(l.modified_at) - epoch_us(c.updated_at)) / 1e6 / 3600.0 AS delay_hours
    FROM checked c
    JOIN landed_files l ON l.file_path = c.source_file
    WHERE NOT c.failed AND c.updated_at IS NOT NULL
)
SELECT feed_name, landing_day,
       count(DISTINCT source_file) AS files,
       count(*) AS rows,
       max(delay_hours) AS max_delay_hours,
       count(*) FILTER (WHERE delay_hours > 24) AS late_rows
FROM delays
GROUP BY feed_name, landing_day
