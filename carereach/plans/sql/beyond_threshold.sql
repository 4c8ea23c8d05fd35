SELECT ubigeo, count(*) AS n_settlements, count(*) FILTER (dist_km > 20) AS n_beyond,
    n_beyond / n_settlements AS share_beyond,
    coalesce(sum(people) FILTER (dist_km > 20), 0)::BIGINT AS people_beyond, max(dist_km) AS max_dist_km
FROM geo_layers JOIN nearest_facility USING (objectid)
WHERE ubigeo IS NOT NULL AND dist_km IS NOT NULL
GROUP BY ubigeo
