-- uses: checked_rows
SELECT entity,
       count(sound) AS source_count,
       count(*) FILTER (validation_reason = 'null') AS null_count,
       count(*) FILTER (validation_reason = 'duplicate') AS duplicate_count,
       count(*) FILTER (validation_reason = 'business_rule') AS business_rule_count,
       count(sound) FILTER (validation_reason IS NULL) AS silver_count
FROM (VALUES ('customer'), ('account'), ('product'), ('transaction'), ('portfolio')) entities (entity)
LEFT JOIN checked_rows USING (entity)
GROUP BY entity
