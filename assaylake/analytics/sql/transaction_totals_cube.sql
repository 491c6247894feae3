-- uses: facts_with_money
SELECT currency, ['type_status', 'type', 'status', 'all'][1 + grouping(transaction_type, status)] AS grain,
       transaction_type, status, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       sum(money) AS amount
FROM facts_with_money
GROUP BY currency, CUBE (transaction_type, status)
