WITH counting AS (
    SELECT DISTINCT ON (codigo_unico, changed_at) *, as_number(norte) AS x, as_number(este) AS y
    FROM facility_updates WHERE codigo_unico IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY update_id DESC),
happenings AS (
    SELECT codigo_unico, changed_at AS valid_from, update_id, closed, nombre, categoria, as_code(ubigeo) AS ubigeo,
        CASE WHEN in_country(x, y) THEN x END AS longitud, CASE WHEN in_country(x, y) THEN y END AS latitud,
        as_count(camas) AS beds
    FROM counting
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_no, n_rows), false AS closed FROM first_row_per_facility)
SELECT codigo_unico, count(*) FILTER (NOT closed) OVER in_time AS version_no, valid_from,
    lead(valid_from) OVER in_time AS valid_to, update_id, nombre, categoria, ubigeo, longitud, latitud, beds
FROM happenings
WINDOW in_time AS (PARTITION BY codigo_unico ORDER BY valid_from NULLS FIRST)
QUALIFY NOT closed
