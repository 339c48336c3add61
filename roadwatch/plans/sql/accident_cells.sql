WITH acc AS (
    SELECT *, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(number_of_casualties), '[+-]?[0-9]+') THEN TRY_CAST(trim(number_of_casualties) AS INTEGER) END AS casualties,
           regexp_extract(date, '[^/]*$', 0) AS year, CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(time, ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part(time, ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part(time, ':', 1) AS INTEGER) END AS hour
    FROM accidents
)
SELECT row_index, lat, lon, CAST(replace(printf('%.2f', lat), '.', '') AS BIGINT) AS lat_cell, CAST(replace(printf('%.2f', lon), '.', '') AS BIGINT) AS lon_cell FROM acc
