WITH acc AS (
    SELECT *, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(number_of_casualties), '[+-]?[0-9]+') THEN TRY_CAST(trim(number_of_casualties) AS INTEGER) END AS casualties,
           regexp_extract(date, '[^/]*$', 0) AS year, CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(time, ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part(time, ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part(time, ':', 1) AS INTEGER) END AS hour
    FROM accidents
),
gaz_cells AS (
    SELECT place_id, line_no, name, CAST(replace(printf('%.2f', latitude), '.', '') AS BIGINT) AS lat_cell, CAST(replace(printf('%.2f', longitude), '.', '') AS BIGINT) AS lon_cell
    FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
cells AS (
    SELECT lat_cell, lon_cell, arg_max(place_id, line_no) AS place_id, arg_max(name, line_no) AS place,
           count(*) AS places_in_cell
    FROM gaz_cells GROUP BY lat_cell, lon_cell
),
placed AS (
    SELECT a.date, a.row_index, a.lat, a.lon, a.casualties, c.place_id, c.place
    FROM (SELECT *, CAST(replace(printf('%.2f', lat), '.', '') AS BIGINT) AS lat_cell, CAST(replace(printf('%.2f', lon), '.', '') AS BIGINT) AS lon_cell FROM acc) a
    LEFT JOIN cells c ON a.lat_cell = c.lat_cell AND a.lon_cell = c.lon_cell
),
dated AS (
    SELECT place, year(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(date, 7, 4) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE)
                            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS year
    FROM placed
),
counts AS (SELECT place, year, count(*) AS accidents FROM dated WHERE year IS NOT NULL GROUP BY place, year),
grid AS (SELECT * FROM (SELECT DISTINCT place FROM counts), (SELECT DISTINCT year FROM counts)),
filled AS (
    SELECT g.place, g.year, coalesce(c.accidents, 0) AS accidents
    FROM grid g LEFT JOIN counts c ON g.place IS NOT DISTINCT FROM c.place AND g.year = c.year
)
SELECT place, CAST(year AS INTEGER) AS year, accidents, accidents - lag(accidents) OVER (PARTITION BY place ORDER BY year) AS change
FROM filled
