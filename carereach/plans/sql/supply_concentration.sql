WITH amounts AS (
    UNPIVOT (
        SELECT unnest(['all', ubigeo[:2]]) AS area, n_facilities::DOUBLE AS n_facilities, total_emergency, eas_baseline
        FROM district_metrics)
    ON n_facilities, total_emergency, eas_baseline INTO NAME measure VALUE amount)
SELECT area, measure, n_districts, total,
    CASE WHEN total > 0 THEN differences / (2 * n_districts * total) END AS gini,
    CASE WHEN total > 0 THEN list_sum(largest[:ceil(n_districts / 10)::BIGINT]) / total END AS top_tenth_share
FROM (
    SELECT area, measure, count(*) AS n_districts, sum(amount) AS total, list(amount ORDER BY amount DESC) AS largest
    FROM amounts GROUP BY ALL)
JOIN (
    SELECT area, measure, sum(abs(a.amount - b.amount)) AS differences
    FROM amounts a JOIN amounts b USING (area, measure) GROUP BY ALL) USING (area, measure)
