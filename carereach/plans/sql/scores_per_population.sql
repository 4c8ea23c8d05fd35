WITH rated AS (
    SELECT fid, ubigeo, n, class_baseline, coalesce(inhabitants, 0)::BIGINT AS population,
        1e4 * n_facilities / nullif(inhabitants, 0) AS fac_per_10k,
        1e4 * total_emergency / nullif(inhabitants, 0) AS emg_per_10k,
        coalesce(km, median(km) OVER ()) AS weighted_dist_km, 1 / (weighted_dist_km + 1) AS nearness
    FROM ranked_districts
    LEFT JOIN (
        SELECT ubigeo, sum(people) AS inhabitants,
            sum(people * dist_nearest_km) / nullif(sum(people) FILTER (dist_nearest_km IS NOT NULL), 0) AS km
        FROM geo_layers JOIN (SELECT objectid, greatest(poblacion, 0) AS people FROM clean_settlements) USING (objectid)
        GROUP BY ubigeo) USING (ubigeo)),
scored AS (
    SELECT *, 0.33 * scaled(fac_per_10k, country) + 0.33 * scaled(emg_per_10k, country)
        + 0.34 * scaled(nearness, country) AS eas_baseline
    FROM rated WINDOW country AS ())
SELECT * EXCLUDE (n, r, class_baseline, nearness), quintile_of(r, n) AS quintile,
    quintile - class_baseline AS quintile_change
FROM (SELECT *, row_number() OVER (ORDER BY round(eas_baseline, 9), fid) AS r FROM scored)
