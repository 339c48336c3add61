WITH geo_parsed AS (
    SELECT p.*, CASE WHEN json_valid(g.j) AND json_type(g.j) = 'OBJECT' AND json_type(g.j, '$.coordinates') = 'ARRAY'
                     THEN TRY_CAST(json_extract(g.j, '$.coordinates') AS DOUBLE[]) END AS coords
    FROM posts p, LATERAL (SELECT replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(geo, '\bu([''"])', '\1', 'g'), '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g'), '''', '"') AS j) g
),
geo_points AS (
    SELECT *, CASE WHEN len(coords) >= 2 THEN coords[1] END AS lat,
              CASE WHEN len(coords) >= 2 THEN coords[2] END AS lon
    FROM geo_parsed
),
located AS (
    SELECT * FROM geo_points WHERE geo IS NOT NULL AND geo <> '' AND lat IS NOT NULL AND lon IS NOT NULL
),
pts AS (SELECT DISTINCT lat, lon FROM located),
cand AS (
    SELECT pt.lat, pt.lon, g.place_id, g.name AS place, g.suburb, g.city,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(g.latitude) - radians(pt.lat)) / 2), 2) + cos(radians(pt.lat)) * cos(radians(g.latitude)) * pow(sin((radians(g.longitude) - radians(pt.lon)) / 2), 2)))) AS distance_km
    FROM pts pt JOIN gazetteer g ON g.latitude IS NOT NULL AND g.longitude IS NOT NULL
    WHERE pt.lat IS NOT NULL AND pt.lon IS NOT NULL
),
best AS (
    SELECT lat, lon, arg_min(place_id, (distance_km, place_id)) AS place_id, min(distance_km) AS distance_km
    FROM cand WHERE distance_km <= 2.0 GROUP BY lat, lon
),
near AS (
    SELECT b.*, g.name AS place, g.suburb, g.city FROM best b JOIN gazetteer g ON g.place_id = b.place_id
)
SELECT l.post_id, l.lat, l.lon, n.place_id, n.place, n.city, n.distance_km
FROM located l LEFT JOIN near n ON n.lat = l.lat AND n.lon = l.lon
