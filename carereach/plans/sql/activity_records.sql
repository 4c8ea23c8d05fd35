-- The non-empty lines of the activity files that load, as fields, beside their file's titles.
WITH matching AS (SELECT * FROM activity_lines WHERE file_name GLOB 'emergencia_ipress_*.csv')
SELECT * FROM split_records(matching, ;)
QUALIFY bool_and(coalesce(len(fields) <= len(titles), false)) OVER (PARTITION BY file_name)
