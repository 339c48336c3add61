SELECT count(*) AS rows, CAST(18 AS INTEGER) AS columns FROM accidents
