-- The district edges in metres. The coordinates are null where a vertex has no projection.
WITH vertices AS (SELECT DISTINCT x1 AS longitud, y1 AS latitud FROM district_edges),
in_metres AS MATERIALIZED (SELECT * FROM projected(vertices))
SELECT fid, ubigeo, polygon_no, ring_no, a.easting_m AS x1, a.northing_m AS y1, b.easting_m AS x2, b.northing_m AS y2
FROM district_edges e
LEFT JOIN in_metres a ON a.longitud = e.x1 AND a.latitud = e.y1
LEFT JOIN in_metres b ON b.longitud = e.x2 AND b.latitud = e.y2
