-- Cardinality, concentration and entropy of the raw text of each lake column.
WITH counts AS (
    SELECT table_name, column_name, nullif(count(cell_text), 0) AS n,
           n / sum(n) OVER (PARTITION BY table_name, column_name) AS share
    FROM lake_cells
    GROUP BY table_name, column_name, cell_text
)
SELECT table_name,
       column_name,
       count(n) AS unique_values_count,
       max(n) AS top_value_counts,
       min(n) AS bottom_value_counts,
       coalesce(sum(share * log2(1 / share)), 0) AS discrete_entropy,
       count(n) / sum(n) AS unique_values
FROM counts
GROUP BY table_name, column_name
