WITH spread AS (
    SELECT spec, count(*) AS size, min(score) AS low, max(score) - min(score) AS extent,
        quantile_cont(score, 0.75) - quantile_cont(score, 0.25) AS iqr
    FROM scores_by_weighting GROUP BY spec),
counted AS (
    SELECT *, CASE WHEN extent = 0 THEN 1 ELSE
        ceil(greatest(log2(size) + 1, least(2 * sqrt(size), extent * cbrt(size) / nullif(2 * iqr,
        0)))) END::INTEGER AS k
    FROM spread),
bins AS (
    SELECT spec, k, bin::INTEGER AS bin,
        CASE WHEN extent = 0 THEN low - 0.5 ELSE low + (bin - 1) * extent / k END AS bin_low,
        CASE WHEN extent = 0 THEN low + 0.5 ELSE low + bin * extent / k END AS bin_high
    FROM (SELECT *, unnest(range(1, k + 1)) AS bin FROM counted))
SELECT spec, bin, bin_low, bin_high, count(*) FILTER (score >= bin_low AND (score < bin_high OR bin = k)) AS n_districts
FROM bins JOIN scores_by_weighting USING (spec) GROUP BY ALL
