SELECT count(*) AS n_districts, avg(eas_baseline) AS mean_eas, stddev_samp(eas_baseline) AS std_eas,
    median(eas_baseline) AS median_eas, count(*) FILTER (ubigeo LIKE '0%') AS n_zero_codes
FROM district_metrics
