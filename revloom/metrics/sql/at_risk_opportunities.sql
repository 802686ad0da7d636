SELECT opportunity_id, account_id, opportunity_name, stage_name, amount, close_date,
       (DATE '2024-12-31' - updated_at)::INT AS idle_days
FROM {{metrics/open_deals}}
WHERE idle_days > 14
