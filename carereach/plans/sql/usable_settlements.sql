SELECT *, greatest(poblacion, 0)::BIGINT AS people FROM projected(clean_settlements)
