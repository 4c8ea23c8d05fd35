WITH unmatched AS (
    SELECT * FROM project_utm WHERE objectid IN (SELECT objectid FROM settlement_districts WHERE fid IS NULL)),
offsets AS (
    SELECT objectid, fid, easting_m - x1 AS px, northing_m - y1 AS py, x2 - x1 AS dx, y2 - y1 AS dy,
        greatest(0, least(1, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS t
    FROM unmatched JOIN projected_edges ON ubigeo IS NOT NULL AND x1 + x2 IS NOT NULL),
gaps AS (
    SELECT objectid, fid, sqrt(min((px - t * dx) * (px - t * dx) + (py - t * dy) * (py - t * dy))) AS metres
    FROM offsets GROUP BY objectid, fid
    QUALIFY metres <= min(metres) OVER (PARTITION BY objectid) + 0.001)
SELECT objectid, fid, ubigeo, border_km
FROM unmatched
LEFT JOIN (SELECT objectid, min(fid) AS fid, min(metres) / 1000 AS border_km FROM gaps GROUP BY ALL) USING (objectid)
LEFT JOIN clean_districts USING (fid)
