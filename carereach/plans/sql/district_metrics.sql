SELECT * EXCLUDE (n, rank_baseline, rank_alternative, class_baseline, class_alternative),
    quintile_label(class_baseline) AS quintile_baseline, quintile_label(class_alternative) AS quintile_alternative
FROM ranked_districts
