-- Bronze trades from one load of every landed trade row into an empty table.
WITH cleaned AS (
    SELECT
        CASE WHEN trim(trade_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_id) END AS trade_id,
        CASE WHEN trim(account_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(account_id) END AS account_id,
        CASE WHEN trim(security_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(security_id) END AS security_id,
        CASE WHEN trim(trade_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_date) END AS trade_date,
        CASE WHEN trim(settlement_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(settlement_date) END AS settlement_date,
        CASE WHEN trim(trade_type) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_type) END AS trade_type,
        CASE WHEN trim(quantity) IN ('', 'NULL', 'null') THEN NULL ELSE trim(quantity) END AS quantity,
        CASE WHEN trim(trade_price) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_price) END AS trade_price,
        CASE WHEN trim(brokerage_rate) IN ('', 'NULL', 'null') THEN NULL ELSE trim(brokerage_rate) END AS brokerage_rate,
        CASE WHEN trim(tax_rate) IN ('', 'NULL', 'null') THEN NULL ELSE trim(tax_rate) END AS tax_rate,
        CASE WHEN trim(exchange_fee) IN ('', 'NULL', 'null') THEN NULL ELSE trim(exchange_fee) END AS exchange_fee,
        CASE WHEN trim(trade_currency) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_currency) END AS trade_currency,
        CASE WHEN trim(trade_status) IN ('', 'NULL', 'null') THEN NULL ELSE trim(trade_status) END AS trade_status,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS updated_at,
        source_file,
        file_row
    FROM raw_trades
),
typed AS (
    SELECT
        trade_id, account_id, security_id,
        CASE WHEN regexp_full_match(trade_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(trade_date, '%m/%d/%Y %H:%M') END AS trade_date_v,
        CASE WHEN regexp_full_match(settlement_date, '\d{1,2}/\d{1,2}/\d{4}')
             THEN CAST(try_strptime(settlement_date, '%m/%d/%Y') AS DATE) END AS settlement_date_v,
        trade_type,
        TRY_CAST(quantity AS DECIMAL(18,4)) AS quantity_v,
        TRY_CAST(trade_price AS DECIMAL(18,6)) AS trade_price_v,
        TRY_CAST(brokerage_rate AS DECIMAL(10,6)) AS brokerage_rate_v,
        TRY_CAST(tax_rate AS DECIMAL(10,6)) AS tax_rate_v,
        TRY_CAST(exchange_fee AS DECIMAL(18,4)) AS exchange_fee_v,
        trade_currency, trade_status,
        CASE WHEN regexp_full_match(created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(created_at, '%m/%d/%Y %H:%M') END AS created_at_v,
        CASE WHEN regexp_full_match(updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(updated_at, '%m/%d/%Y %H:%M') END AS updated_at_v,
        md5(trade_id || created_at || updated_at) AS record_hash,
        (trade_date IS NOT NULL AND trade_date_v IS NULL)
          OR (settlement_date IS NOT NULL AND settlement_date_v IS NULL)
          OR (quantity IS NOT NULL AND quantity_v IS NULL)
          OR (trade_price IS NOT NULL AND trade_price_v IS NULL)
          OR (brokerage_rate IS NOT NULL AND brokerage_rate_v IS NULL)
          OR (tax_rate IS NOT NULL AND tax_rate_v IS NULL)
          OR (exchange_fee IS NOT NULL AND exchange_fee_v IS NULL)
          OR (created_at IS NOT NULL AND created_at_v IS NULL)
          OR (updated_at IS NOT NULL AND updated_at_v IS NULL) AS parse_error,
        source_file, file_row
    FROM cleaned
)
SELECT
    trade_id, account_id, security_id, trade_date_v AS trade_date, settlement_date_v AS settlement_date,
    trade_type, quantity_v AS quantity, trade_price_v AS trade_price, brokerage_rate_v AS brokerage_rate,
    tax_rate_v AS tax_rate, exchange_fee_v AS exchange_fee, trade_currency, trade_status,
    created_at_v AS created_at, updated_at_v AS updated_at,
    source_file AS source_file_name, CAST(file_row AS BIGINT) AS file_row_number, record_hash
FROM typed
WHERE NOT parse_error
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY updated_at_v DESC NULLS LAST, source_file DESC, file_row DESC
) = 1
