-- The 0/1 targets of every labelled column, in rule order.
WITH rule_types AS (
    FROM unnest([
        'min_in_range', 'max_in_range', 'avg_in_range', 'sum_in_range', 'median_in_range', 'std_dev_in_range',
        'values_are_not_empty', 'values_are_empty', 'values_are_unique', 'values_in_set',
        'top_N_values_in_set', 'most_frequent_value_in_set', 'matches_pattern'
    ]) WITH ORDINALITY AS listed(rule_type, rule_no)
),
labelled AS (
    SELECT table_name, column_name,
           list(rule_type) FILTER (label = 1) AS suited,
           (SELECT list(rule_type ORDER BY rule_no) FROM rule_types) AS in_order
    FROM rule_labels
    GROUP BY table_name, column_name
)
SELECT table_name,
       column_name,
       [IF(list_contains(suited, rule_type), 1, 0) FOR rule_type IN in_order] AS targets,
       CAST(coalesce(list_unique(suited), 0) AS INTEGER) AS positive_count
FROM labelled
