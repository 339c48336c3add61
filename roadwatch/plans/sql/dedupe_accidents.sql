SELECT a.*, c.copies
FROM accidents a
JOIN (SELECT accident_index, min(row_index) AS row_index, count(*) AS copies FROM accidents GROUP BY accident_index) c
  ON a.accident_index = c.accident_index AND a.row_index = c.row_index
