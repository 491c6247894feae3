-- uses: checked_account
SELECT * EXCLUDE (raw, source_file, landed_at, incomplete, broken, sound)
FROM checked_account
