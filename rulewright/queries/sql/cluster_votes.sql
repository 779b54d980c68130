-- The rule types that confident cluster assignments vote for.
WITH rule_types AS (
    FROM unnest([
        'min_in_range', 'max_in_range', 'avg_in_range', 'sum_in_range', 'median_in_range', 'std_dev_in_range',
        'values_are_not_empty', 'values_are_empty', 'values_are_unique', 'values_in_set',
        'top_N_values_in_set', 'most_frequent_value_in_set', 'matches_pattern'
    ]) WITH ORDINALITY AS listed(rule_type, rule_no)
),
assignments AS (
    SELECT table_name, column_name, clusterer,
           split_part(cluster_name, '_', 1) AS cluster_type,
           TRY_CAST(split_part(cluster_name, '_', 2) AS INTEGER) AS cluster_no,
           CASE WHEN isnan(confidence) THEN NULL
                WHEN confidence >= 0.8 THEN 'high'
                WHEN confidence >= 0.5 THEN 'mid' END AS band
    FROM cluster_members
    WHERE regexp_full_match(cluster_name, '[a-z]+_-?[0-9]{1,9}')
)
SELECT DISTINCT table_name, column_name, clusterer, rule_type, band
FROM assignments
JOIN cluster_rules USING (clusterer, cluster_type, cluster_no)
JOIN rule_types USING (rule_type)
WHERE band IS NOT NULL
