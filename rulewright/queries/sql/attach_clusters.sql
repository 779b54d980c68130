-- Every profile with its two cluster assignments, if it has them.
WITH profiles AS (
    FROM numeric_profiles
    UNION ALL BY NAME FROM string_profiles
    UNION ALL BY NAME FROM datetime_profiles
    UNION ALL BY NAME FROM boolean_profiles
)
SELECT table_name,
       column_name,
       semantic_dtype,
       kmeans.cluster_name AS kmeans_cluster,
       IF(isnan(kmeans.confidence), NULL, kmeans.confidence) AS kmeans_confidence,
       dbscan.cluster_name AS dbscan_cluster,
       IF(isnan(dbscan.confidence), NULL, dbscan.confidence) AS dbscan_confidence
FROM profiles
LEFT JOIN (FROM cluster_members WHERE clusterer = 'kmeans') AS kmeans USING (table_name, column_name)
LEFT JOIN (FROM cluster_members WHERE clusterer = 'dbscan') AS dbscan USING (table_name, column_name)
