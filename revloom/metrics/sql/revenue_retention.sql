SELECT arr_month, count(*) AS base_accounts, sum(earlier) AS base_revenue,
       sum(least(amount, earlier))::DOUBLE / sum(earlier)::DOUBLE AS gross_retention,
       sum(amount)::DOUBLE / sum(earlier)::DOUBLE AS net_retention,
       avg((amount > 0)::INT) AS account_retention
FROM (
    SELECT *, lag(amount, 12) OVER (PARTITION BY account_id ORDER BY arr_month) AS earlier
    FROM {{metrics/account_months}}
)
WHERE earlier > 0
GROUP BY ALL
