WITH grid AS (
    SELECT spec, min(score) AS low, max(score) AS high, stddev_samp(score) * count(*) ^ (-0.2) AS bandwidth,
        unnest(range(200))::INTEGER AS grid_no
    FROM scores_by_weighting GROUP BY spec HAVING low < high)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density)
FROM (
    SELECT spec, grid_no, x, bandwidth,
        avg(exp(-(((x - score) / bandwidth) ^ 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM (SELECT *, low + grid_no * (high - low) / 199 AS x FROM grid) JOIN scores_by_weighting USING (spec)
    GROUP BY spec, grid_no, x, bandwidth)
