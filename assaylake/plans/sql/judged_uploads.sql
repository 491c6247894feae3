-- Every upload under landing/ with its text, header, errors and destination.
WITH schemas (entity, declared) AS (VALUES
    ('customer', ['customer_id', 'customer_name', 'email', 'phone', 'city', 'state', 'country', 'created_date',
                  'updated_at']),
    ('account', ['account_id', 'customer_id', 'account_type', 'account_status', 'opening_date', 'balance',
                 'currency', 'updated_at']),
    ('product', ['product_id', 'product_name', 'product_type', 'risk_category', 'interest_rate', 'status',
                 'created_date']),
    ('transaction', ['transaction_id', 'customer_id', 'account_id', 'product_id', 'transaction_date',
                     'transaction_type', 'quantity', 'price', 'amount', 'currency', 'status', 'updated_at']),
    ('portfolio', ['portfolio_id', 'customer_id', 'account_id', 'portfolio_name', 'portfolio_type',
                   'total_value', 'currency', 'valuation_date', 'updated_at'])
), named AS (
    SELECT upload_id, object_key, make_timestamp(epoch_us(landed_at)) AS landed_at, content,
           CASE WHEN len(string_split(object_key, '/')) >= 3 THEN string_split(object_key, '/')[2] END AS entity,
           string_split(object_key, '/')[-1] AS file_name,
           regexp_replace(TRY(decode(content)), '^\x{FEFF}', '') AS text
    FROM landing_files
    WHERE starts_with(object_key, 'landing/')
), opened AS (
    SELECT *,
           CASE WHEN entity IS NULL THEN 'Invalid S3 path. Expected landing/<entity>/<file>.'
                WHEN declared IS NULL THEN 'Unsupported entity: ' || entity
                WHEN octet_length(content) = 0 THEN 'File is empty.'
                WHEN text IS NULL THEN 'File is not UTF-8.'
                WHEN regexp_full_match(text, '[\t-\r\x{85}\p{Z}]*') THEN 'File contains no data.' END AS fatal,
           CASE WHEN fatal IS NULL THEN regexp_extract_all(
               chr(10) || regexp_replace(text, '\r\n?', chr(10), 'g'),
               '\n((?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*)', 1) END AS records
    FROM named
    LEFT JOIN schemas USING (entity)
), parsed AS (
    SELECT *,
           CASE WHEN fatal IS NULL THEN octet_length(content) END AS file_size,
           len(list_filter(records[2:], lambda r: r != '')) AS record_count,
           CASE WHEN records[1] = '' THEN []
                ELSE list_transform(
                    regexp_extract_all(',' || records[1], ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
                    lambda f: replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                              || regexp_replace(f, '^"(?:[^"]|"")*"?', '')) END AS header,
           list_sort(list_filter(declared, lambda c: NOT list_contains(header, c))) AS missing
    FROM opened
), judged AS (
    SELECT *,
           list_filter([
               CASE WHEN NOT ends_with(lower(file_name), '.csv')
                    THEN 'Invalid file extension. Only CSV files are supported.' END,
               fatal,
               CASE WHEN len(missing) > 0 THEN 'Missing required columns: ' || array_to_string(missing, ', ') END,
               CASE WHEN len(header) > len(list_distinct(header)) THEN 'Duplicate column names found.' END,
               CASE WHEN record_count = 0 THEN 'CSV contains header but no data records.' END
           ], lambda e: e IS NOT NULL) AS errors,
           len(errors) = 0 AS valid,
           valid AND len(header) = len(declared) AS passes,
           concat_ws('/', if(valid, 'bronze', 'rejected'), coalesce(entity, 'None'), file_name) AS destination
    FROM parsed
)
SELECT *, row_number() OVER (PARTITION BY destination ORDER BY landed_at DESC, upload_id DESC) = 1 AS kept
FROM judged
