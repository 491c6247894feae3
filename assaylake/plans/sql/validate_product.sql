-- uses: checked_product
SELECT * EXCLUDE (raw, source_file, landed_at, incomplete, broken, sound)
FROM checked_product
