SELECT side, fid, ubigeo, district_name, rank_baseline AS score_rank, eas_baseline, median_eas,
    round(eas_baseline, 9) < round(median_eas, 9) AS below_median
FROM (SELECT *, median(eas_baseline) OVER () AS median_eas, unnest(['bottom', 'top']) AS side FROM ranked_districts)
WHERE CASE side WHEN 'bottom' THEN rank_baseline <= 15 ELSE rank_baseline > n - 15 END
