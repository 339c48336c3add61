SELECT place_id, line_no, name, latitude, longitude, suburb, city
FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL
