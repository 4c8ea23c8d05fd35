-- The positions of the table $1 with the shapes that cover them, by a ray through the edges in the table $2.
(SELECT longitud, latitud, fid,
    bool_or(turn(e, longitud, latitud) = 0 AND longitud BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
FROM (SELECT DISTINCT longitud, latitud FROM $1)
JOIN (
    SELECT *, min(x1) OVER (PARTITION BY fid) AS west, max(x1) OVER (PARTITION BY fid) AS east,
        unnest(generate_series(floor(100 * least(y1, y2))::BIGINT, floor(100 * greatest(y1, y2))::BIGINT)) AS band
    FROM $2) e
    ON floor(100 * latitud) = band AND longitud BETWEEN west AND east
    AND latitud BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY longitud, latitud, fid
HAVING on_ring OR count(*) FILTER (
    (y1 > latitud) != (y2 > latitud) AND (turn(e, longitud, latitud) > 0) = (y2 > y1)) % 2 = 1)
