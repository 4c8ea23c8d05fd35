SELECT * FROM distinct_facilities WHERE in_country(longitud, latitud)
