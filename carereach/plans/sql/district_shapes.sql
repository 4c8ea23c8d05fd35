-- The distinct districts, with a null geometry in place of a malformed one.
SELECT fid, as_code(iddist) AS ubigeo, distrito AS district_name,
    CASE WHEN len(geometry) > 0
        AND len([p FOR p IN geometry IF len(p) > 0]) = len(geometry)
        AND len([r FOR r IN flatten(geometry) IF len(r) >= 4 AND r[1] = r[-1]]) = len(flatten(geometry))
        AND len([v FOR v IN flatten(flatten(geometry)) IF isfinite(v.lon) AND isfinite(v.lat)])
            = len(flatten(flatten(geometry)))
    THEN geometry END AS geometry
FROM districts
QUALIFY fid = min(fid) OVER (PARTITION BY iddist, distrito, prov, dep, districts.geometry)
