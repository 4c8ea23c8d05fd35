SELECT ubigeo, count(*) AS n_pop_centers, avg(dist_nearest_km) AS mean_dist_km, max(dist_nearest_km) AS max_dist_km
FROM geo_layers WHERE ubigeo IS NOT NULL
GROUP BY ubigeo
