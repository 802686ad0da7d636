-- Every account that ever earned, in every reported month, with its amount or 0.
WITH earned AS (
    SELECT account_id, arr_month, sum(arr_usd) AS revenue
    FROM {{warehouse/contract_months}} WHERE account_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT account_id, unnest((SELECT list(arr_month) FROM {{metrics/reported_months}})) AS arr_month
    FROM (SELECT DISTINCT account_id FROM earned)
)
SELECT account_id, arr_month, greatest(coalesce(revenue, 0), 0) AS amount
FROM grid LEFT JOIN earned USING (account_id, arr_month)
