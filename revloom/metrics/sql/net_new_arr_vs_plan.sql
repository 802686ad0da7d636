WITH actual AS (SELECT arr_month, 12 * sum(arr_usd) AS amount FROM {{warehouse/contract_months}} GROUP BY ALL),
planned AS (
    SELECT date_trunc('month', period_start)::DATE AS arr_month, sum(target_amount) AS planned_arr
    FROM owner_targets WHERE target_kind = 'net_new_arr' GROUP BY ALL
), changes AS (
    SELECT arr_month, coalesce(amount, 0) AS annual_arr,
           annual_arr - lag(annual_arr) OVER (ORDER BY arr_month) AS net_new_arr, planned_arr
    FROM {{metrics/reported_months}} LEFT JOIN actual USING (arr_month) LEFT JOIN planned USING (arr_month)
)
SELECT *, net_new_arr - planned_arr::DECIMAL(38, 6) AS plan_variance,
       net_new_arr::DOUBLE / nullif(planned_arr, 0)::DOUBLE AS attainment
FROM changes
