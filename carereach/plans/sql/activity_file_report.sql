WITH matching AS (SELECT * FROM activity_lines WHERE file_name GLOB 'emergencia_ipress_*.csv'),
files AS (
    SELECT file_name, regexp_extract(file_name, '([^_]*)\.csv$', 1) AS file_year,
        CASE WHEN count(fields) < count(*) THEN 'malformed quotes'
            WHEN bool_or(len(fields) > len(titles)) THEN 'too many fields' END AS skipped,
        count(*) - 1 AS n_records,
        coalesce(max(len([t FOR t IN titles IF regexp_matches(t, '[,;]')])), 0)::INTEGER AS n_dropped_columns
    FROM split_records(matching, ;) GROUP BY file_name),
counts AS (
    SELECT file_name, as_count(filled[name]) AS n
    FROM delivered_activity JOIN (SELECT DISTINCT name FROM activity_header_map WHERE is_volume) ON true)
SELECT files.*, count(n) AS n_readable, coalesce(sum(n), 0) AS visits
FROM files LEFT JOIN counts USING (file_name) GROUP BY ALL
