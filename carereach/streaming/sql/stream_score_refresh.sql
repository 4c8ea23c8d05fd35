SELECT fid, ubigeo, total_emergency, as_, eas_baseline, eas_alternative, quintile_baseline, quintile_alternative
FROM district_metrics
