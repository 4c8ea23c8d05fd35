SELECT spec, measure, avg(amount) FILTER (class = 1) AS q1_mean, avg(amount) FILTER (class = 5) AS q5_mean,
    q5_mean / nullif(q1_mean, 0) AS q5_to_q1, q1_mean / nullif(q5_mean, 0) AS q1_to_q5
FROM (
    SELECT *, unnest(['n_facilities', 'total_emergency', 'mean_dist_km', 'score']) AS measure
    FROM (SELECT unnest(['baseline', 'alternative']) AS spec))
LEFT JOIN measures_by_weighting USING (spec, measure)
GROUP BY spec, measure
