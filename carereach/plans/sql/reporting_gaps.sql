SELECT codigo_unico, (month_start + INTERVAL 1 MONTH)::DATE AS gap_start, (resumed - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', month_start, resumed) - 1)::INTEGER AS n_months,
    n_months * (visits + next_visits) / 2 AS estimated_visits
FROM (
    SELECT *, lead(month_start) OVER series AS resumed, lead(visits) OVER series AS next_visits
    FROM facility_monthly_activity WINDOW series AS (PARTITION BY codigo_unico ORDER BY month_start))
WHERE n_months > 0
