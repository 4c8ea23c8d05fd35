SELECT fid, ubigeo, district_name, rank_baseline AS score_rank,
    fs AS facility_score, as_ AS activity_score, acs AS access_score
FROM ranked_districts WHERE rank_baseline <= 30
