SELECT objectid, dist_km, remote_rank, quintile_label(class) AS quintile
FROM (
    SELECT *, row_number() OVER (ORDER BY round(dist_km * 1000) DESC, objectid) AS remote_rank, count(*) OVER () AS n,
        quintile_of(remote_rank, n) AS class
    FROM nearest_facility WHERE dist_km IS NOT NULL)
