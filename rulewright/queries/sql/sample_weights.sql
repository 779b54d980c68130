-- The mean label probability of every labelled column.
SELECT table_name,
       column_name,
       avg(prob) FILTER (NOT isnan(prob)) AS weight,
       CAST(count(*) FILTER (NOT isnan(prob)) AS INTEGER) AS prob_count
FROM rule_labels
GROUP BY table_name, column_name
