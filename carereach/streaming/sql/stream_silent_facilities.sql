WITH filings AS (
    SELECT DISTINCT codigo_unico, reported_at, epoch_us(reported_at) AS micros
    FROM emergency_activity WHERE codigo_unico IS NOT NULL AND reported_at IS NOT NULL),
pauses AS (SELECT *, micros - lag(micros) OVER (PARTITION BY codigo_unico ORDER BY micros) AS pause FROM filings)
SELECT codigo_unico, min(reported_at) AS spell_start, max(reported_at) AS spell_end, count(*) AS n_filings,
    (SELECT max(micros) FROM filings) - max(micros) > 90 * 864e8 AS fell_silent
FROM (
    SELECT *,
    count(*) FILTER (pause > 90 * 864e8) OVER (PARTITION BY codigo_unico ORDER BY micros) AS spell FROM pauses)
GROUP BY codigo_unico, spell
