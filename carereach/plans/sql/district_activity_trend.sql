WITH calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM facility_monthly_activity),
totals AS (
    SELECT ubigeo, month_start, count(codigo_unico) AS n_reporting, coalesce(sum(visits), 0) AS visits
    FROM calendar JOIN (SELECT DISTINCT ubigeo FROM clean_districts) ON ubigeo IS NOT NULL
    LEFT JOIN facility_monthly_activity USING (ubigeo, month_start)
    GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER one_year = 12 THEN sum(visits) OVER one_year END AS visits_12m,
    visits / nullif(lag(visits, 12) OVER (PARTITION BY ubigeo ORDER BY month_start), 0) AS year_ratio
FROM totals WINDOW one_year AS (PARTITION BY ubigeo ORDER BY month_start ROWS 11 PRECEDING)
