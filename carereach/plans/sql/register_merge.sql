WITH deciding AS (
    SELECT DISTINCT ON (codigo_unico) *, as_number(norte) AS x, as_number(este) AS y
    FROM facility_updates WHERE codigo_unico IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC)
SELECT codigo_unico, nombre, categoria, as_code(ubigeo) AS ubigeo,
    CASE WHEN in_country(x, y) THEN x END AS longitud, CASE WHEN in_country(x, y) THEN y END AS latitud,
    as_count(camas) AS beds, update_id
FROM deciding WHERE NOT closed
UNION ALL BY NAME
SELECT * EXCLUDE (row_no, n_rows) FROM first_row_per_facility ANTI JOIN deciding USING (codigo_unico)
