-- Each data line of the activity files, with its filled fields as a map from column name to text.
SELECT file_name, line_no, regexp_extract(file_name, '([^_]*)\.csv$', 1) AS file_year,
    map_from_entries([(c.name, fields[c.position]) FOR c IN coalesce(kept, []) IF fields[c.position] != '']) AS filled
FROM activity_records
LEFT JOIN (
    SELECT file_name, list({name: name, position: position} ORDER BY name) AS kept
    FROM (SELECT file_name, name, min(position) AS position FROM activity_header_map WHERE NOT dropped GROUP BY ALL)
    GROUP BY file_name) USING (file_name)
WHERE NOT is_header
