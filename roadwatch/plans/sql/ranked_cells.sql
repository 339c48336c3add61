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
    SELECT a.row_index, a.lat, a.lon, a.casualties, c.place_id, c.place
    FROM (SELECT *, CAST(replace(printf('%.2f', lat), '.', '') AS BIGINT) AS lat_cell, CAST(replace(printf('%.2f', lon), '.', '') AS BIGINT) AS lon_cell FROM acc) a
    LEFT JOIN cells c ON a.lat_cell = c.lat_cell AND a.lon_cell = c.lon_cell
),
pc AS (SELECT a.*, CAST(replace(printf('%.2f', a.lat), '.', '') AS BIGINT) AS lat_cell, CAST(replace(printf('%.2f', a.lon), '.', '') AS BIGINT) AS lon_cell FROM placed a),
g AS (SELECT lat_cell, lon_cell, any_value(place_id) AS place_id, any_value(place) AS place, count(*) AS incidents,
             CAST(coalesce(sum(casualties), 0) AS BIGINT) AS casualties FROM pc GROUP BY lat_cell, lon_cell)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, lat_cell ASC NULLS FIRST, lon_cell ASC NULLS FIRST) - 1 AS BIGINT) AS rank,
       lat_cell, lon_cell, place_id, place, incidents, casualties FROM g
