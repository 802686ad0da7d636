WITH signed AS (
    SELECT DISTINCT account_id, account_name, contract_id, total_contract_value
    FROM {{crm/wide_table}}
    WHERE contract_status IN ('Activated', 'Signed') AND total_contract_value IS NOT NULL
)
SELECT row_number() OVER (ORDER BY total_tcv DESC, account_id)::INT AS place, *
FROM (SELECT account_id, account_name, sum(total_contract_value) AS total_tcv FROM signed GROUP BY ALL)
QUALIFY place <= 10
