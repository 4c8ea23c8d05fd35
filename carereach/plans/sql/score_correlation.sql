SELECT count(*) AS n_districts, nullif(corr(eas_baseline, eas_alternative), 'nan') AS pearson,
    nullif(corr(tied_baseline, tied_alternative), 'nan') AS spearman,
    count(*) FILTER (class_baseline = class_alternative) AS n_same_quintile
FROM (
    SELECT *, avg(rank_baseline) OVER (PARTITION BY round(eas_baseline, 9)) AS tied_baseline,
        avg(rank_alternative) OVER (PARTITION BY round(eas_alternative, 9)) AS tied_alternative
    FROM ranked_districts)
