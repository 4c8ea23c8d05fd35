WITH rated AS (
    SELECT province, coalesce(n_inside, 0) AS n_facilities, total_emergency, coalesce(n_located, 1) AS n_pop_centers,
        coalesce(km, median(km) OVER ()) AS mean_dist_km, 1e4 * n_facilities / n_pop_centers AS supply,
        1e4 * total_emergency / n_pop_centers AS activity, 1 / (mean_dist_km + 1) AS nearness
    FROM (
        SELECT ubigeo[:4] AS province, coalesce(sum(total_emergency), 0) AS total_emergency
        FROM (SELECT DISTINCT ubigeo FROM clean_districts WHERE ubigeo IS NOT NULL)
        LEFT JOIN activity_by_district USING (ubigeo) GROUP BY ALL)
    LEFT JOIN (
        SELECT polygon_ubigeo[:4] AS province, count(DISTINCT row_no) AS n_inside
        FROM facility_district_join GROUP BY ALL) USING (province)
    LEFT JOIN (
        SELECT province, count(*) AS n_located, avg(dist_nearest_km) AS km
        FROM (SELECT DISTINCT ubigeo[:4] AS province, objectid, dist_nearest_km FROM geo_layers)
        GROUP BY ALL) USING (province)),
scored AS (
    SELECT * EXCLUDE (supply, activity, nearness), count(*) OVER country AS n,
        0.33 * scaled(supply, country) + 0.33 * scaled(activity, country)
            + 0.34 * scaled(nearness, country) AS eas_baseline
    FROM rated WINDOW country AS ())
SELECT * EXCLUDE (n, r), quintile_of(r, n) AS quintile
FROM (SELECT *, row_number() OVER (ORDER BY round(eas_baseline, 9), province) AS r FROM scored)
