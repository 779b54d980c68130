-- For every table and rule type, how many of the table's columns have the label.
WITH rule_types AS (
    FROM unnest([
        'min_in_range', 'max_in_range', 'avg_in_range', 'sum_in_range', 'median_in_range', 'std_dev_in_range',
        'values_are_not_empty', 'values_are_empty', 'values_are_unique', 'values_in_set',
        'top_N_values_in_set', 'most_frequent_value_in_set', 'matches_pattern'
    ]) WITH ORDINALITY AS listed(rule_type, rule_no)
),
labelled_tables AS (
    SELECT table_name, count(DISTINCT column_name) AS column_count,
           unnest((SELECT list(rule_type) FROM rule_types)) AS rule_type
    FROM rule_labels
    GROUP BY table_name
),
positives AS (SELECT table_name, rule_type, count(*) AS positive FROM rule_labels WHERE label = 1 GROUP BY ALL)
SELECT table_name,
       rule_type,
       IF(positive IS NULL, 0, 1) AS table_label,
       coalesce(positive, 0) AS positive_columns,
       column_count
FROM labelled_tables
LEFT JOIN positives USING (table_name, rule_type)
