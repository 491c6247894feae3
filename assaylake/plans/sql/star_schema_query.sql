-- uses: facts_with_money, dim_customer, dim_account, dim_product
SELECT year(transaction_date)::INTEGER AS year, state, account_type, product_type, f.currency,
       count(*) AS transactions, sum(money) AS amount
FROM facts_with_money f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_account a ON a.account_id = f.account_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
GROUP BY ALL
