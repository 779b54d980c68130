-- The values of later shipments that no early shipment had in the same column.
WITH texts AS (
    SELECT loaded_at >= TIMESTAMP '2025-03-22' AS is_later,
           CAST(account_id AS VARCHAR) AS account_id, status, zone_code, postal_code, contact_email, recipient
    FROM shipments
),
cells AS (UNPIVOT texts ON COLUMNS(* EXCLUDE (is_later)) INTO NAME column_name VALUE value_text)
SELECT column_name,
       value_text,
       count(*) AS violation_count,
       sum(count(*)) OVER (PARTITION BY column_name) / (SELECT count(*) FROM texts WHERE is_later) AS error_rate
FROM cells
WHERE column_name IN (SELECT column_name FROM cells WHERE NOT is_later)
GROUP BY column_name, value_text
HAVING bool_and(is_later)
