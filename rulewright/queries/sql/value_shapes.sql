-- The histogram of value shapes of each lake column.
WITH shaped AS (
    SELECT table_name, column_name,
           cell_text
               .regexp_replace('[a-z]', 'a', 'g')
               .regexp_replace('[A-Z]', 'A', 'g')
               .regexp_replace('\p{Nd}', '9', 'g')
               .regexp_replace('[;!?]', 'P', 'g')
               .regexp_replace('[^aA9P@.:/_-]', '_', 'g') AS shape
    FROM lake_cells
    WHERE cell_text IS NOT NULL
)
SELECT table_name,
       column_name,
       shape,
       count(*) AS value_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM shaped
GROUP BY table_name, column_name, shape
