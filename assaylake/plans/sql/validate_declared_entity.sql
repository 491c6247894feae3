WITH flagged AS (
    SELECT 'customer' AS entity, [c_custkey] AS key,
           c_custkey IS NULL OR coalesce(trim(c_name, ' '), '') = '' AS incomplete,
           coalesce(c_acctbal < 0, false) AS broken
    FROM customer
    UNION ALL
    SELECT 'lineitem', [l_orderkey, l_linenumber],
           l_orderkey IS NULL OR l_linenumber IS NULL OR l_partkey IS NULL OR l_shipdate IS NULL
               OR l_extendedprice IS NULL,
           coalesce(l_quantity <= 0 OR l_extendedprice < 0 OR l_returnflag NOT IN ('A', 'N', 'R'), false)
    FROM lineitem
), judged AS (
    SELECT entity,
           CASE WHEN incomplete THEN 'null'
                WHEN count(*) OVER (PARTITION BY entity, key, incomplete) > 1 THEN 'duplicate'
                WHEN broken THEN 'business_rule'
                ELSE 'silver' END AS outcome
    FROM flagged
)
SELECT entity,
       count(outcome) AS source_count,
       count(*) FILTER (outcome = 'null') AS null_count,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_count,
       count(*) FILTER (outcome = 'business_rule') AS business_rule_count,
       count(*) FILTER (outcome = 'silver') AS silver_count
FROM (VALUES ('customer'), ('lineitem')) entities (entity)
LEFT JOIN judged USING (entity)
GROUP BY entity
