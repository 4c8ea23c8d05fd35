WITH scored AS (
    SELECT file_year, fid, ubigeo, visits AS total_emergency, n,
        0.33 * fs + 0.33 * scaled(rate, one_year) + 0.34 * acs AS eas_baseline
    FROM (
        SELECT * EXCLUDE (visits), coalesce(visits, 0) AS visits, 1e4 * coalesce(visits, 0) / n_pop_centers AS rate
        FROM ranked_districts
        JOIN (SELECT DISTINCT file_year FROM emergency_activity) ON regexp_full_match(file_year, '[0-9]{4}')
        LEFT JOIN (SELECT file_year, ubigeo, sum(visits) AS visits FROM clean_activity GROUP BY ALL)
            USING (file_year, ubigeo))
    WINDOW one_year AS (PARTITION BY file_year)),
classed AS (
    SELECT *, row_number() OVER (PARTITION BY file_year ORDER BY round(eas_baseline, 9), fid) AS r,
        quintile_of(r, n) AS quintile
    FROM scored)
SELECT this.* EXCLUDE (n, r), earlier.quintile AS previous_quintile, this.quintile - earlier.quintile AS quintile_change
FROM classed this
LEFT JOIN classed earlier ON this.fid = earlier.fid AND this.file_year::INTEGER = earlier.file_year::INTEGER + 1
