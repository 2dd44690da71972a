-- ISINs (upper-cased) that several security ids carry in bronze securities:
-- the ids in ascending order and the number of bronze rows. Bronze keeps the
-- parsed row with the latest updated_at per security id (then file, then
-- line, both descending); a NULL id is one group.
WITH cleaned AS (
    SELECT
        CASE WHEN trim(security_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(security_id) END AS security_id,
        CASE WHEN trim(security_symbol) IN ('', 'NULL', 'null') THEN NULL ELSE trim(security_symbol) END AS security_symbol,
        CASE WHEN trim(security_name) IN ('', 'NULL', 'null') THEN NULL ELSE trim(security_name) END AS security_name,
        CASE WHEN trim(isin_code) IN ('', 'NULL', 'null') THEN NULL ELSE trim(isin_code) END AS isin_code,
        CASE WHEN trim(security_type) IN ('', 'NULL', 'null') THEN NULL ELSE trim(security_type) END AS security_type,
        CASE WHEN trim(asset_class) IN ('', 'NULL', 'null') THEN NULL ELSE trim(asset_class) END AS asset_class,
        CASE WHEN trim(exchange_code) IN ('', 'NULL', 'null') THEN NULL ELSE trim(exchange_code) END AS exchange_code,
        CASE WHEN trim(currency) IN ('', 'NULL', 'null') THEN NULL ELSE trim(currency) END AS currency,
        CASE WHEN trim(face_value) IN ('', 'NULL', 'null') THEN NULL ELSE trim(face_value) END AS face_value,
        CASE WHEN trim(coupon_rate) IN ('', 'NULL', 'null') THEN NULL ELSE trim(coupon_rate) END AS coupon_rate,
        CASE WHEN trim(maturity_date) IN ('', 'NULL', 'null') THEN NULL ELSE trim(maturity_date) END AS maturity_date,
        CASE WHEN trim(created_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_at) END AS created_at,
        CASE WHEN trim(updated_at) IN ('', 'NULL', 'null') THEN NULL ELSE trim(updated_at) END AS updated_at,
        source_file, file_row
    FROM raw_securities
),
parsed AS (
    SELECT security_id, isin_code,
           CASE WHEN regexp_full_match(updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(updated_at, '%m/%d/%Y %H:%M') END AS updated_at_v,
           source_file, file_row
    FROM cleaned
    WHERE NOT ((face_value IS NOT NULL AND NOT TRY_CAST(face_value AS DECIMAL(18,4)) IS NOT NULL)
       OR (coupon_rate IS NOT NULL AND NOT TRY_CAST(coupon_rate AS DECIMAL(10,4)) IS NOT NULL)
       OR (created_at IS NOT NULL AND NOT (regexp_full_match(created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(created_at, '%m/%d/%Y %H:%M') IS NOT NULL))
       OR (updated_at IS NOT NULL AND NOT (regexp_full_match(updated_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND try_strptime(updated_at, '%m/%d/%Y %H:%M') IS NOT NULL)))
),
bronze AS (
    SELECT security_id, upper(isin_code) AS isin_code
    FROM parsed
    QUALIFY row_number() OVER (
        PARTITION BY security_id
        ORDER BY updated_at_v DESC NULLS LAST, source_file DESC, file_row DESC
    ) = 1
)
SELECT isin_code,
       list_sort(list(DISTINCT security_id) FILTER (WHERE security_id IS NOT NULL)) AS security_ids,
       count(*) AS rows
FROM bronze
WHERE isin_code IS NOT NULL
GROUP BY isin_code
HAVING count(DISTINCT security_id) > 1
