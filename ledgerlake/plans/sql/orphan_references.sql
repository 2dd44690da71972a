-- Referenced ids that occur as no raw row's key in the referenced feed.
WITH refs AS (
    SELECT 'trade_account' AS relation, account_id AS id FROM raw_trades
    UNION ALL SELECT 'trade_security', security_id FROM raw_trades
    UNION ALL SELECT 'cash_account', account_id FROM raw_cash_transactions
    UNION ALL SELECT 'account_customer', customer_id FROM raw_accounts
),
cleaned AS (
    SELECT relation, nullif(trim(id), '') AS referenced_id
    FROM refs
),
known AS (
    SELECT 'trade_account' AS relation, trim(account_id) AS id FROM raw_accounts
    UNION ALL SELECT 'cash_account', trim(account_id) FROM raw_accounts
    UNION ALL SELECT 'trade_security', trim(security_id) FROM raw_securities
    UNION ALL SELECT 'account_customer', trim(customer_id) FROM raw_customers
)
SELECT c.relation, c.referenced_id, count(*) AS rows
FROM cleaned c
WHERE c.referenced_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.relation = c.relation AND k.id = c.referenced_id)
GROUP BY 1, 2
