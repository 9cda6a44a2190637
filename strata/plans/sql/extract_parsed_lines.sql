-- Selected lines split into fields and classified as header, empty, good or bad.
SELECT
    file_name, line_no, line, received_at, fields,
    CASE
        WHEN line_no = 1 THEN 'header'
        WHEN content = '' THEN 'empty'
        WHEN len(fields) = 9
         AND (fields[3] = '' OR (regexp_full_match(fields[3], '-?[0-9]+') AND try_cast(fields[3] AS BIGINT) IS NOT NULL))
         AND (fields[4] = '' OR (regexp_full_match(fields[4], '-?[0-9]+') AND try_cast(fields[4] AS INTEGER) IS NOT NULL))
         AND (fields[5] = '' OR (regexp_full_match(fields[5], '-?[0-9]+') AND try_cast(fields[5] AS INTEGER) IS NOT NULL))
         AND (fields[6] = '' OR (regexp_full_match(fields[6], '-?[0-9]+') AND try_cast(fields[6] AS INTEGER) IS NOT NULL))
         AND (fields[7] = '' OR (regexp_full_match(fields[7], '-?[0-9]+') AND try_cast(fields[7] AS INTEGER) IS NOT NULL))
         AND (fields[8] = '' OR (regexp_full_match(fields[8], '-?[0-9]+') AND try_cast(fields[8] AS INTEGER) IS NOT NULL))
         AND (fields[9] = '' OR (regexp_full_match(fields[9], '-?[0-9]+') AND try_cast(fields[9] AS INTEGER) IS NOT NULL))
        THEN 'good'
        ELSE 'bad'
    END AS status
FROM (
    SELECT *, string_split(content, ',') AS fields
    FROM (
        SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS content
        FROM extract_selected_lines
    ) stripped
) split_lines
