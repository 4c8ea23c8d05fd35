WITH judged AS (
    SELECT row_no, ubigeo, longitud AS x, latitud AS y, least(x, -x) AS west, least(y, -y) AS south,
        CASE WHEN x IS NULL OR y IS NULL THEN 'missing' WHEN in_country(x, y) THEN 'inside'
            WHEN in_country(y, x) THEN 'swapped' WHEN in_country(west, south) THEN 'unsigned'
                ELSE 'outside' END AS reading
    FROM distinct_facilities),
mended AS (
    SELECT row_no, ubigeo, reading,
        CASE reading WHEN 'inside' THEN x WHEN 'swapped' THEN y WHEN 'unsigned' THEN west END AS longitud,
        CASE reading WHEN 'inside' THEN y WHEN 'swapped' THEN x WHEN 'unsigned' THEN south END AS latitud
    FROM judged)
SELECT row_no, m.ubigeo,
    CASE WHEN reading != 'inside' THEN reading WHEN count(fid) = 0 THEN 'no_polygon'
        WHEN m.ubigeo IS NULL THEN 'no_code'
        WHEN bool_or(m.ubigeo = d.ubigeo) THEN 'agrees' ELSE 'conflicts' END AS status,
    longitud, latitud, coalesce(min(d.ubigeo) FILTER (m.ubigeo = d.ubigeo), min(d.ubigeo)) AS suggested_ubigeo
FROM mended m
LEFT JOIN covering(mended, district_edges) USING (longitud, latitud)
LEFT JOIN clean_districts d USING (fid)
GROUP BY row_no, m.ubigeo, reading, longitud, latitud
