WITH amounts AS (
    SELECT owner_id, date_trunc('quarter', close_date)::DATE AS close_quarter, coalesce(sum(amount), 0) AS open_amount
    FROM {{metrics/open_deals}} LEFT JOIN {{sources/latest_accounts}} USING (account_id)
    WHERE close_date IS NOT NULL
    GROUP BY ALL
), quotas AS (
    SELECT owner_id, date_trunc('quarter', period_start)::DATE AS close_quarter, sum(target_amount) AS quota
    FROM owner_targets WHERE target_kind = 'quota' GROUP BY ALL
)
SELECT *, open_amount::DOUBLE / nullif(quota, 0)::DOUBLE AS coverage
FROM amounts LEFT JOIN quotas USING (owner_id, close_quarter)
