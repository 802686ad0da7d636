WITH won AS (FROM {{sources/latest_opportunities}} WHERE NOT is_deleted AND is_won),
firsts AS (
    FROM {{sources/latest_contracts}}
    WHERE NOT is_deleted AND opportunity_id IS NOT NULL
        AND contract_status IN ('Activated', 'Signed', 'Expired', 'Terminated')
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY start_date NULLS LAST, contract_id) = 1
)
SELECT opportunity_id,
       CASE WHEN contract_id IS NULL THEN 'no_contract' WHEN is_won IS NULL THEN 'no_won_deal'
            WHEN amount IS DISTINCT FROM total_contract_value THEN 'amount_differs' END AS finding,
       amount AS deal_amount, contract_id, total_contract_value AS contract_value
FROM won FULL JOIN firsts USING (opportunity_id)
WHERE finding IS NOT NULL
