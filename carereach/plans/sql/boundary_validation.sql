WITH vertices AS (SELECT DISTINCT fid AS owner, x1 AS longitud, y1 AS latitud FROM district_edges),
intrusions AS (
    SELECT fid, count(DISTINCT owner) AS n
    FROM vertices JOIN covering(vertices, district_edges) USING (longitud, latitud)
    WHERE NOT on_ring AND owner != fid GROUP BY fid),
crossing AS (
    SELECT fid FROM district_edges a JOIN district_edges b USING (fid)
    WHERE sign(turn(a, b.x1, b.y1)) * sign(turn(a, b.x2, b.y2)) < 0
        AND sign(turn(b, a.x1, a.y1)) * sign(turn(b, a.x2, a.y2)) < 0),
sizes AS (
    SELECT fid, sum(CASE ring_no WHEN 0 THEN area ELSE -area END) / 1e6 AS area_km2, sum(metres) / 1000 AS perimeter_km
    FROM (
        SELECT fid, polygon_no, ring_no, abs(fsum(x1 * (y2 - 9e6) - x2 * (y1 - 9e6))) / 2 AS area,
            sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS metres, bool_and(x1 IS NOT NULL) AS whole
        FROM projected_edges GROUP BY ALL)
    GROUP BY fid HAVING bool_and(whole))
SELECT fid, ubigeo, ubigeo IS NOT NULL AND count(*) OVER (PARTITION BY ubigeo) > 1 AS repeated_code,
    CASE WHEN n_polygons > 0 THEN fid IN (SELECT fid FROM crossing) END AS self_crossing,
    CASE WHEN n_polygons > 0 THEN coalesce(n, 0) END AS n_intruders, area_km2, perimeter_km
FROM clean_districts LEFT JOIN intrusions USING (fid) LEFT JOIN sizes USING (fid)
