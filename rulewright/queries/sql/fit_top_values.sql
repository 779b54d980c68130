-- The five commonest values of each lake column.
SELECT table_name,
       column_name,
       CAST(row_number() OVER commonest_first AS INTEGER) AS place,
       cell_text AS top_value,
       count(*) AS value_count
FROM lake_cells
WHERE cell_text IS NOT NULL
GROUP BY table_name, column_name, cell_text
WINDOW commonest_first AS (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell_text)
QUALIFY place <= 5
