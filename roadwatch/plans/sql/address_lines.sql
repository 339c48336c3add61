WITH acc AS (
    SELECT *, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(number_of_casualties), '[+-]?[0-9]+') THEN TRY_CAST(trim(number_of_casualties) AS INTEGER) END AS casualties,
           regexp_extract(date, '[^/]*$', 0) AS year, CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(time, ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part(time, ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part(time, ':', 1) AS INTEGER) END AS hour
    FROM accidents
),
cand AS (
    SELECT pt.row_index, g.place_id, g.name AS place, g.suburb, g.city,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(g.latitude) - radians(pt.lat)) / 2), 2) + cos(radians(pt.lat)) * cos(radians(g.latitude)) * pow(sin((radians(g.longitude) - radians(pt.lon)) / 2), 2)))) AS distance_km
    FROM acc pt JOIN gazetteer g ON g.latitude IS NOT NULL AND g.longitude IS NOT NULL
    WHERE pt.lat IS NOT NULL AND pt.lon IS NOT NULL
),
best AS (
    SELECT row_index, arg_min(place_id, (distance_km, place_id)) AS place_id, min(distance_km) AS distance_km
    FROM cand WHERE distance_km <= 1.0 GROUP BY row_index
),
near AS (
    SELECT b.*, g.name AS place, g.suburb, g.city FROM best b JOIN gazetteer g ON g.place_id = b.place_id
)
SELECT a.row_index, CASE WHEN n.place IS NULL AND n.suburb IS NULL AND n.city IS NULL THEN NULL
                         ELSE concat_ws(', ', n.place, n.suburb, n.city) END AS address
FROM acc a LEFT JOIN near n ON n.row_index = a.row_index
