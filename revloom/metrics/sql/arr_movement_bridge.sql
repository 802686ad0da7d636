WITH pairs AS (
    SELECT *, lag(amount) OVER (PARTITION BY account_id ORDER BY arr_month) AS earlier, amount - earlier AS change
    FROM {{metrics/account_months}}
)
SELECT arr_month, coalesce(sum(earlier), 0) AS opening_revenue,
       coalesce(sum(change) FILTER (earlier = 0), 0) AS new_revenue,
       coalesce(sum(change) FILTER (earlier > 0 AND change > 0), 0) AS expansion,
       coalesce(sum(change) FILTER (amount > 0 AND change < 0), 0) AS contraction,
       coalesce(sum(change) FILTER (amount = 0), 0) AS churned_revenue,
       coalesce(sum(amount), 0) AS closing_revenue
FROM {{metrics/reported_months}} LEFT JOIN pairs USING (arr_month)
WHERE arr_month > DATE '2020-01-01'
GROUP BY ALL
