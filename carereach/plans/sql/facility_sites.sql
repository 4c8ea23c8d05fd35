SELECT * FROM projected(clean_facilities)
