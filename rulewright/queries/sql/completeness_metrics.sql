-- Present and absent values per load day and shipment column.
WITH presence AS (
    SELECT CAST(loaded_at AS DATE) AS load_day,
           COLUMNS(*) IS NOT NULL
               AND NOT (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) IN ('nan', '-nan'))
    FROM shipments
)
SELECT load_day,
       column_name,
       count(*) AS row_count,
       count(*) FILTER (present) AS property_count,
       count(*) FILTER (NOT present) AS absent_property,
       property_count / row_count AS value_present,
       absent_property / row_count AS value_absent
FROM (UNPIVOT presence ON COLUMNS(* EXCLUDE (load_day)) INTO NAME column_name VALUE present)
GROUP BY load_day, column_name
