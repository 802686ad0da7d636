SELECT * FROM contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY updated_at DESC) = 1
