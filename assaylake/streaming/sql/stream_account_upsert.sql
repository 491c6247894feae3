-- uses: account_versions
SELECT * RENAME (place AS versions)
FROM account_versions
QUALIFY place = max(place) OVER (PARTITION BY account_id)
