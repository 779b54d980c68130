-- The four profile tables as one, with null for NaN.
WITH profiles AS (
    FROM numeric_profiles
    UNION ALL BY NAME FROM string_profiles
    UNION ALL BY NAME FROM datetime_profiles
    UNION ALL BY NAME FROM boolean_profiles
)
SELECT table_name, column_name, dtype, semantic_dtype,
       CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (table_name, column_name, dtype, semantic_dtype)))
            THEN COLUMNS(* EXCLUDE (table_name, column_name, dtype, semantic_dtype)) END
FROM profiles
