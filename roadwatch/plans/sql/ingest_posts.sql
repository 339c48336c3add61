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
)
SELECT post_id, created_at, text, geo, lat, lon, lat IS NOT NULL AND lon IS NOT NULL AS parsed
FROM geo_points WHERE geo IS NOT NULL AND geo <> ''
