SELECT run_date, unnest(['dim_accounts', 'fact_opportunities', 'fact_arr', 'fact_usage']) AS model_name
FROM (SELECT unnest([DATE '2024-11-30', DATE '2024-12-15', DATE '2024-12-31']) AS run_date)
