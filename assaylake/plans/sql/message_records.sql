-- One row per element of each distinct message's Records, or one with index -1 if there are none.
WITH messages AS (
    SELECT message_id, make_timestamp(epoch_us(sent_at)) AS sent_at, count(*) AS deliveries,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM arrival_events
    GROUP BY ALL
), indexed AS (
    SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS well_formed,
           unnest(CASE WHEN json_array_length(body, '$.Records') > 0
                       THEN range(json_array_length(body, '$.Records')::BIGINT)
                       ELSE [-1] END)::INTEGER AS record_index
    FROM messages
), extracted AS (
    SELECT *,
           body ->> ('$.Records[' || record_index || '].s3.bucket.name') AS bucket,
           replace(body ->> ('$.Records[' || record_index || '].s3.object.key'), '+', ' ') AS encoded_key
    FROM indexed
)
-- Each well-formed UTF-8 sequence of escapes is decoded; any other escape stands for U+FFFD.
SELECT message_id, sent_at, deliveries, well_formed, record_index, bucket,
       array_to_string(list_transform(
           regexp_extract_all(
               encoded_key,
               '(?is)%[cd][0-9a-f]%[89ab][0-9a-f]|%e[0-9a-f](%[89ab][0-9a-f]){1,2}'
               || '|%f[0-4](%[89ab][0-9a-f]){1,3}|%[0-9a-f]{2}|.'),
           lambda piece: if(length(piece) = 1, piece, coalesce(TRY(url_decode(piece)), chr(65533)))), '')
           AS object_key
FROM extracted
