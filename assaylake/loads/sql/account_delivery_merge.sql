-- uses: checked_account, bronze_lines
WITH delivered AS (
    SELECT cells['account_id'] AS account_id, cells['customer_id'] AS customer_id,
           cells['account_type'] AS account_type, cells['account_status'] AS account_status,
           CASE WHEN regexp_full_match(cells['opening_date'], '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(cells['opening_date'] AS DATE) END AS opening_date,
           TRY_CAST(cells['balance'] AS DOUBLE) AS balance, cells['currency'] AS currency,
           CASE WHEN regexp_full_match(cells['updated_at'], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN TRY_CAST(cells['updated_at'] AS TIMESTAMP) END AS updated_at,
           landed_at
    FROM bronze_lines
    WHERE entity = 'account' AND passes
), candidates AS (
    SELECT *, false AS published
    FROM delivered
    WHERE trim(account_id, ' ') != '' AND trim(customer_id, ' ') != '' AND trim(account_type, ' ') != ''
      AND NOT coalesce(balance < 0 OR account_status NOT IN ('ACTIVE', 'INACTIVE', 'CLOSED'), false)
    UNION ALL BY NAME
    SELECT *, true AS published
    FROM checked_account
    WHERE validation_reason IS NULL
)
SELECT account_id, customer_id, account_type, account_status, opening_date, balance, currency, updated_at,
       CASE WHEN NOT bool_or(published) OVER account THEN 'inserted'
            WHEN bool_and(published) OVER account THEN 'untouched'
            WHEN published THEN 'stale'
            ELSE 'updated' END AS action
FROM candidates
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (
    account ORDER BY updated_at DESC, published DESC, landed_at DESC, customer_id DESC, account_type DESC,
                     account_status DESC, opening_date DESC, balance DESC, currency DESC) = 1
