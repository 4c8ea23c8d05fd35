SELECT zoom, floor(2 ^ zoom * (longitud + 180) / 360)::INTEGER AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(latitud))) / pi()) / 2)::INTEGER AS tile_y,
    count(*) AS n_settlements, sum(people)::BIGINT AS people, avg(dist_km) AS mean_dist_km, max(dist_km) AS max_dist_km
FROM (SELECT *, unnest([5, 8, 11]) AS zoom FROM nearest_facility JOIN clean_settlements USING (objectid))
GROUP BY ALL
