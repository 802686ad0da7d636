SELECT contract_id, arr_month, arr_usd FROM {{warehouse/contract_months}} WHERE arr_usd < 0
