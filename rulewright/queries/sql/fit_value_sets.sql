-- Every distinct value of every lake column, with the size of its column's set.
SELECT table_name,
       column_name,
       cell_text AS allowed_value,
       count(*) OVER (PARTITION BY table_name, column_name) AS set_size
FROM lake_cells
WHERE cell_text IS NOT NULL
GROUP BY table_name, column_name, cell_text
