coalesce(TRY_CAST(trunc(as_number($1)) AS INTEGER), 0)
