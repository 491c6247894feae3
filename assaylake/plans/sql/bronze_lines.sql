-- Every data line of every bronze file, split into fields; cells maps the header's names to them.
-- uses: judged_uploads
WITH files AS (
    SELECT *, string_split_regex(text, '\r\n?|\n') AS lines
    FROM judged_uploads
    WHERE valid AND kept
), numbered AS (
    SELECT entity, file_name, landed_at, header, passes,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM files
), split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
               lambda f: replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_replace(f, '^"(?:[^"]|"")*"?', '')) AS fields
    FROM numbered
    WHERE line_number > 1 AND trim(line, ' ') != ''
)
SELECT *, map(header, list_transform(header, lambda name, place: nullif(fields[place], ''))) AS cells
FROM split
