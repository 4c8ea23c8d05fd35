-- Each accepted record of the register files, with its filled fields as a map from column name to text.
SELECT file_name, line_no,
    map_from_entries([(name, fields[list_position(names, name)]) FOR name IN list_sort(list_distinct(names))
                      IF fields[list_position(names, name)] != '']) AS filled
FROM (SELECT *, [standard_name(title) FOR title IN titles] AS names FROM split_records(register_lines, ,))
WHERE NOT is_header AND len(fields) <= len(titles)
