SELECT fid, ubigeo, CASE WHEN ubigeo IS NULL THEN district_name ELSE first_name END AS district_name,
    coalesce(n_listed, 0) AS n_facilities, coalesce(total_emergency, 0) AS total_emergency,
    coalesce(n_located, 1) AS n_pop_centers,
    coalesce(mean_km, median(mean_km) OVER ()) AS mean_dist_km, mean_km IS NULL AS imputed
FROM clean_districts
LEFT JOIN (SELECT ubigeo, first(district_name ORDER BY fid) AS first_name FROM clean_districts GROUP BY ALL)
    USING (ubigeo)
LEFT JOIN (SELECT ubigeo, count(*) AS n_listed FROM facility_district_join GROUP BY ALL) USING (ubigeo)
LEFT JOIN activity_by_district USING (ubigeo)
LEFT JOIN (SELECT ubigeo, count(*) AS n_located, avg(dist_nearest_km) AS mean_km FROM geo_layers GROUP BY ALL)
    USING (ubigeo)
