SELECT table_name,
    CASE WHEN code IS NULL THEN 'missing'
        WHEN written = code AND code IN (SELECT ubigeo FROM clean_districts) THEN 'sound'
        WHEN code IN (SELECT ubigeo FROM clean_districts) THEN 'repaired'
        WHEN regexp_full_match(code, '[0-9]{6}') THEN 'unknown' ELSE 'malformed' END AS state,
    count(*) AS n_rows, count(DISTINCT written) AS n_spellings
FROM (
    SELECT 'facilities' AS table_name, ubigeo AS written, as_code(ubigeo) AS code FROM facilities
    UNION ALL SELECT 'emergency_activity', ubigeo, as_code(ubigeo) FROM emergency_activity)
GROUP BY table_name, state
