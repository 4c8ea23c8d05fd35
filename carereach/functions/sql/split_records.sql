-- The non-empty Latin-1 records of the table $1, split at $2. The fields are null where quotes are malformed.
(SELECT file_name, line_no, fields, first(fields) OVER file AS titles, row_number() OVER file = 1 AS is_header
FROM (
    SELECT file_name, line_no,
        array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(raw_line), '..')], '') AS line,
        regexp_extract_all(line || '$2', '("(?:[^"]|"")*"|[^"$2][^$2]*|)$2', 1) AS written,
        CASE WHEN array_to_string(written, '$2') = line THEN
            [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN written] END AS fields
    FROM $1 WHERE octet_length(raw_line) > 0)
WINDOW file AS (PARTITION BY file_name ORDER BY line_no))
