SELECT spec, quintile_label(class) AS quintile, count(*) AS n_districts, avg(score) AS mean_eas,
    avg(n_facilities) AS mean_facilities, avg(mean_dist_km) AS mean_dist
FROM scores_by_weighting GROUP BY ALL
