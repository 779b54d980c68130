-- The four votes of every profile for every rule type.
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
fired AS (
    SELECT DISTINCT table_name, column_name, rule_type, clusterer || '_' || band AS voter
    FROM assignments
    JOIN cluster_rules USING (clusterer, cluster_type, cluster_no)
    JOIN profiles USING (table_name, column_name)
    WHERE band IS NOT NULL
),
ballots AS (
    SELECT DISTINCT table_name, column_name, unnest((SELECT list(rule_type) FROM rule_types)) AS rule_type
    FROM profiles
)
SELECT table_name,
       column_name,
       rule_type,
       max(IF(voter = 'kmeans_high', 1, -1)) AS kmeans_high,
       max(IF(voter = 'kmeans_mid', 1, -1)) AS kmeans_mid,
       max(IF(voter = 'dbscan_high', 1, -1)) AS dbscan_high,
       max(IF(voter = 'dbscan_mid', 1, -1)) AS dbscan_mid
FROM ballots
LEFT JOIN fired USING (table_name, column_name, rule_type)
GROUP BY ALL
