WITH delayed AS (
    SELECT *, greatest(0, epoch_us(reported_at) - epoch_us(month_start + INTERVAL 1 MONTH)) // 604800000000 AS weeks,
        unnest(['all', CASE WHEN regexp_full_match(ubigeo, '[0-9]{6}') THEN left(ubigeo, 2) END]) AS area
    FROM dated_reports WHERE reported_at IS NOT NULL),
so_far AS (
    SELECT area, month_start, delay_weeks, count(DISTINCT codigo_unico) AS facilities_so_far,
        coalesce(sum(visits), 0) AS visits_so_far
    FROM (SELECT DISTINCT area, month_start, weeks AS delay_weeks FROM delayed) JOIN delayed USING (area, month_start)
    WHERE weeks <= delay_weeks GROUP BY ALL)
SELECT *, facilities_so_far / first(facilities_so_far) OVER latest AS facility_share,
    visits_so_far / nullif(first(visits_so_far) OVER latest, 0) AS visit_share
FROM so_far
WINDOW latest AS (PARTITION BY area, month_start ORDER BY delay_weeks DESC)
