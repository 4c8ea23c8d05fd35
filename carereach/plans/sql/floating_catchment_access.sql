WITH reach AS (
    SELECT objectid, coalesce(1 / nullif(sum(people) OVER (PARTITION BY row_no), 0), 0) AS share
    FROM usable_settlements s JOIN facility_sites f
    ON (floor(s.easting_m / 1000) - floor(f.easting_m / 1000)) ^ 2
        + (floor(s.northing_m / 1000) - floor(f.northing_m / 1000)) ^ 2 <= 400)
SELECT objectid, count(share) AS n_in_reach, 1e4 * coalesce(sum(share), 0) AS fac_per_10k
FROM usable_settlements LEFT JOIN reach USING (objectid) GROUP BY objectid
