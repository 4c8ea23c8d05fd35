SELECT name AS column_name, count(*) AS n_rows, count(as_count(value)) AS n_numeric,
    n_numeric / n_rows AS numeric_share, 2 * n_numeric > n_rows AS is_numeric
FROM (UNPIVOT (
    SELECT coalesce(COLUMNS(* EXCLUDE (codigo_unico, file_year, ubigeo, reported_at)), '')
    FROM (SELECT DISTINCT * FROM emergency_activity)) ON COLUMNS(*))
GROUP BY name
