-- uses: checked_portfolio
SELECT * EXCLUDE (raw, source_file, landed_at, incomplete, broken, sound)
FROM checked_portfolio
