-- The rows of the four models as they stand after each of the three runs.
WITH a AS (FROM accounts), o AS (FROM opportunities), c AS (FROM contracts), u AS (FROM platform_usage),
run1 AS (
    WITH accounts AS (FROM a WHERE landed_on <= DATE '2024-11-30'),
         opportunities AS (FROM o WHERE landed_on <= DATE '2024-11-30'),
         contracts AS (FROM c WHERE landed_on <= DATE '2024-11-30'),
         platform_usage AS (FROM u WHERE landed_on <= DATE '2024-11-30')
    FROM {{plans/keyed_model_rows}} WHERE is_row AND arr_month IS DISTINCT FROM DATE '2024-12-01'
), seen2 AS (
    WITH accounts AS (FROM a WHERE landed_on <= DATE '2024-12-15'),
         opportunities AS (FROM o WHERE landed_on <= DATE '2024-12-15'),
         contracts AS (FROM c WHERE landed_on <= DATE '2024-12-15'),
         platform_usage AS (FROM u WHERE landed_on <= DATE '2024-12-15')
    FROM {{plans/keyed_model_rows}}
), seen3 AS (
    WITH accounts AS (FROM a WHERE landed_on <= DATE '2024-12-31'),
         opportunities AS (FROM o WHERE landed_on <= DATE '2024-12-31'),
         contracts AS (FROM c WHERE landed_on <= DATE '2024-12-31'),
         platform_usage AS (FROM u WHERE landed_on <= DATE '2024-12-31')
    FROM {{plans/keyed_model_rows}}
), taken2 AS (
    SELECT model_name, id
    FROM seen2 LEFT JOIN (SELECT model_name, max(updated_at) AS mark FROM run1 GROUP BY ALL) USING (model_name)
    WHERE model_name = 'dim_accounts' OR mark IS NULL OR updated_at > mark - 3 OR arr_month = DATE '2024-12-01'
), run2 AS (
    FROM run1 ANTI JOIN taken2 USING (model_name, id)
    UNION ALL FROM seen2 SEMI JOIN taken2 USING (model_name, id) WHERE is_row
), taken3 AS (
    SELECT model_name, id
    FROM seen3 LEFT JOIN (SELECT model_name, max(updated_at) AS mark FROM run2 GROUP BY ALL) USING (model_name)
    WHERE model_name = 'dim_accounts' OR mark IS NULL OR updated_at > mark - 3
), run3 AS (
    FROM run2 ANTI JOIN taken3 USING (model_name, id)
    UNION ALL FROM seen3 SEMI JOIN taken3 USING (model_name, id) WHERE is_row
)
SELECT DATE '2024-11-30' AS run_date, * FROM run1
UNION ALL SELECT DATE '2024-12-15', * FROM run2
UNION ALL SELECT DATE '2024-12-31', * FROM run3
