SELECT codigo_unico, month_start, visits, median_visits,
    median(abs(visits - median_visits)) OVER (PARTITION BY codigo_unico) AS mad,
    (visits - median_visits) / mad AS deviation
FROM facility_monthly_activity
JOIN (
    SELECT codigo_unico, median(visits) AS median_visits
    FROM facility_monthly_activity GROUP BY ALL HAVING count(visits) >= 12) USING (codigo_unico)
QUALIFY mad > 0 AND abs(visits - median_visits) > 5 * mad
