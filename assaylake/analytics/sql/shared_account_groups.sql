-- uses: fact_transaction
WITH RECURSIVE uses AS (
    SELECT customer_id, account_id, count(*) AS facts
    FROM fact_transaction
    WHERE status = 'COMPLETED'
    GROUP BY ALL
), labels (customer_id, label) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT b.customer_id, label
    FROM labels
    JOIN uses a USING (customer_id)
    JOIN uses b ON b.account_id = a.account_id AND b.customer_id > label
), members AS (
    SELECT customer_id, min(label) AS group_id FROM labels GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers, count(DISTINCT account_id) AS group_accounts,
           sum(facts)::BIGINT AS group_transactions
    FROM members
    JOIN uses USING (customer_id)
    GROUP BY group_id
)
FROM members
JOIN sizes USING (group_id)
