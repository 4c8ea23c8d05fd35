SELECT spec, measure, CASE WHEN count(DISTINCT amount) > 1 THEN
    sum((class_mean - mean) ^ 2) / sum((amount - mean) ^ 2) END AS between_share
FROM (
    SELECT *, unnest(['n_facilities', 'total_emergency', 'mean_dist_km', 'fs', 'as_', 'acs']) AS measure
    FROM (SELECT unnest(['baseline', 'alternative']) AS spec))
LEFT JOIN (
    SELECT *, avg(amount) OVER (PARTITION BY spec, measure) AS mean,
        avg(amount) OVER (PARTITION BY spec, measure, class) AS class_mean
    FROM measures_by_weighting) USING (spec, measure)
GROUP BY ALL
