SELECT date_trunc('week', make_timestamp(epoch_us(reported_at)))::DATE AS week_start, ubigeo,
    count(*) AS n_rows, coalesce(sum(visits), 0) AS visits
FROM clean_activity WHERE reported_at IS NOT NULL
GROUP BY ALL
