WITH origins AS (
    SELECT * FROM leads
    QUALIFY row_number() OVER (PARTITION BY converted_opportunity_id ORDER BY converted_at NULLS LAST, lead_id) = 1
)
SELECT opportunity_id, deal.account_id, account_name, account_type AS opportunity_from_account_type, industry,
       lead_id, lead_source, lead_type AS opportunity_from_lead_type, opportunity_name, stage_name, is_won, is_closed,
       close_date, deal.created_at AS opportunity_created_at, amount AS arr_usd,
       (close_date - deal.created_at)::INT AS days_to_close,
       CASE WHEN is_won THEN 'Won' WHEN is_closed AND NOT is_won THEN 'Lost' ELSE 'Open' END AS opportunity_status,
       deal.updated_at
FROM {{sources/latest_opportunities}} deal
LEFT JOIN {{sources/latest_accounts}} account USING (account_id)
LEFT JOIN origins ON converted_opportunity_id = opportunity_id
