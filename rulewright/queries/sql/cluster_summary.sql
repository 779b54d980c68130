-- The size, median metrics and mapped rule types of every cluster.
WITH profiles AS (
    FROM numeric_profiles
    UNION ALL BY NAME FROM string_profiles
    UNION ALL BY NAME FROM datetime_profiles
    UNION ALL BY NAME FROM boolean_profiles
),
rule_types AS (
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
),
mapped AS (
    SELECT clusterer, cluster_type, cluster_no, list(rule_type ORDER BY rule_no) AS mapped_types
    FROM (SELECT DISTINCT * FROM cluster_rules)
    JOIN rule_types USING (rule_type)
    GROUP BY ALL
)
SELECT clusterer,
       cluster_type,
       cluster_no,
       count(*) AS member_count,
       count(band) AS voting_count,
       median(value_absent) FILTER (NOT isnan(value_absent)) AS median_value_absent,
       median(unique_values) FILTER (NOT isnan(unique_values)) AS median_unique_values,
       median(discrete_entropy) FILTER (NOT isnan(discrete_entropy)) AS median_entropy,
       coalesce(any_value(mapped_types), []) AS rule_types
FROM assignments
JOIN (SELECT DISTINCT * FROM profiles) USING (table_name, column_name)
LEFT JOIN mapped USING (clusterer, cluster_type, cluster_no)
GROUP BY clusterer, cluster_type, cluster_no
