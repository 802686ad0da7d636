WITH early_contracts AS (FROM contracts WHERE landed_on <= DATE '2024-11-30'),
early_accounts AS (FROM accounts WHERE landed_on <= DATE '2024-11-30'),
first_load AS (
    WITH contracts AS (FROM early_contracts), accounts AS (FROM early_accounts)
    FROM {{warehouse/fact_arr}} WHERE arr_month < DATE '2024-12-01'
), fresh AS {{warehouse/fact_arr}},
rebuilt AS (
    SELECT contract_id FROM contracts WHERE coalesce(updated_at > (SELECT max(updated_at) - 3 FROM first_load), true)
    UNION SELECT contract_id FROM fresh WHERE arr_month = DATE '2024-12-01'
)
SELECT * FROM first_load ANTI JOIN rebuilt USING (contract_id)
UNION ALL FROM fresh SEMI JOIN rebuilt USING (contract_id)
