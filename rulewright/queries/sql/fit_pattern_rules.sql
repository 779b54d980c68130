-- The commonest shape of each lake column, and the share of its cells that have another.
WITH shapes AS (
    SELECT table_name, column_name,
           cell_text
               .regexp_replace('[a-z]', 'a', 'g')
               .regexp_replace('[A-Z]', 'A', 'g')
               .regexp_replace('\p{Nd}', '9', 'g')
               .regexp_replace('[;!?]', 'P', 'g')
               .regexp_replace('[^aA9P@.:/_-]', '_', 'g') AS shape,
           count(*) AS cells,
           count(cell_text) AS present
    FROM lake_cells
    GROUP BY ALL
)
SELECT table_name,
       column_name,
       first(shape ORDER BY present DESC, shape) AS rho_text,
       max(present) AS match_count,
       (sum(present) - max(present)) / sum(cells) AS error_rate
FROM shapes
GROUP BY table_name, column_name
HAVING max(present) > 0
