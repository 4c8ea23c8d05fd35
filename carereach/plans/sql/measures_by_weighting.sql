UNPIVOT (SELECT spec, class, n_facilities::DOUBLE AS n_facilities, total_emergency, mean_dist_km, fs, as_, acs, score
         FROM scores_by_weighting)
ON COLUMNS(* EXCLUDE (spec, class)) INTO NAME measure VALUE amount
