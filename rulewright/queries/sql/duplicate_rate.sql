-- The share of repeated values in each column of the order lines.
WITH texts AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' THEN CAST(COLUMNS(*) AS VARCHAR)
                WHEN CAST(COLUMNS(*) AS VARCHAR) = '-0.0' THEN '0.0'
                WHEN CAST(COLUMNS(*) AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(COLUMNS(*) AS VARCHAR) END
    FROM lineitem
)
SELECT column_name,
       count(value_text) AS present_count,
       count(DISTINCT value_text) AS distinct_count,
       (present_count - distinct_count) / nullif(present_count, 0) AS error_rate,
       present_count = distinct_count AS passed
FROM texts UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
