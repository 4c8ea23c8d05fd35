SELECT fid, ubigeo, district_name, eas_baseline, eas_alternative, eas_alternative - eas_baseline AS delta,
    sign(round(delta, 9))::INTEGER AS side, row_number() OVER (ORDER BY round(delta, 9) DESC, fid) AS position,
    rank_alternative - rank_baseline AS rank_shift
FROM ranked_districts
