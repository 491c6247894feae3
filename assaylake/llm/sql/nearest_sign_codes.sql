WITH codes AS (
    SELECT vec_id,
           array_to_string([CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END FOR x IN embedding], '') AS bits,
           rpad(bits, ((length(bits) + 7) // 8 * 8)::INTEGER, '0') AS code
    FROM embeddings
    WHERE len(embedding) > 0
),
distances AS (
    SELECT asked.vec_id AS query_id, found.vec_id AS neighbour_id, hamming(asked.code, found.code)::INTEGER AS distance
    FROM codes AS asked JOIN codes AS found ON length(asked.code) = length(found.code)
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
       neighbour_id,
       distance
FROM distances
QUALIFY rank <= 10
