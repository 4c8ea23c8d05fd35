SELECT fid, ubigeo, min(r) AS min_rank, max(r) AS max_rank, avg(r) AS mean_rank,
    count(*) FILTER (quintile_of(r, n) = 1) AS n_bottom, count(*) FILTER (quintile_of(r, n) = 5) AS n_top
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY i, j ORDER BY round(i / 20 * fs + j / 20 * as_ + (20 - i - j) / 20 * acs, 9), fid) AS r
    FROM ranked_districts, range(1, 19) supply(i), range(1, 19) activity(j) WHERE i + j < 20)
GROUP BY ALL
