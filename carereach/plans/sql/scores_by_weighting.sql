SELECT *, 'baseline' AS spec, eas_baseline AS score, class_baseline AS class FROM ranked_districts
UNION ALL
SELECT *, 'alternative', eas_alternative, class_alternative FROM ranked_districts
