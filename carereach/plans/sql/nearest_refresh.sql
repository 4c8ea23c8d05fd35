WITH sites AS MATERIALIZED (
    SELECT false AS merged, codigo_unico, easting_m, northing_m FROM projected(first_row_per_facility)
    UNION ALL SELECT true, codigo_unico, easting_m, northing_m FROM projected(register_merge)),
choices AS (
    SELECT objectid, min(site) FILTER (NOT merged) AS was, min(site) FILTER (merged) AS now
    FROM (
        SELECT objectid, merged, (km_between(s, f), codigo_unico, (f.easting_m, f.northing_m)) AS site
        FROM usable_settlements s JOIN sites f ON true)
    GROUP BY objectid)
SELECT objectid, was[2] AS old_code, was[1] AS old_km, now[2] AS new_code, now[1] AS new_km
FROM choices WHERE was[2] IS DISTINCT FROM now[2] OR was[3] IS DISTINCT FROM now[3]
