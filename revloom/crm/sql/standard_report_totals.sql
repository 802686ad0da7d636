SELECT 'converted_account_rows' AS report_name, count(*) AS row_count, NULL::DECIMAL(38, 2) AS control_total
FROM {{crm/converted_account_rows}}
UNION ALL SELECT 'leads_converted_in_quarter', count(*), NULL
FROM {{crm/leads_converted_in_quarter}}
UNION ALL SELECT 'large_active_contracts', count(*), sum(total_contract_value)::DECIMAL(38, 2)
FROM {{crm/large_active_contracts}}
UNION ALL SELECT 'wide_distinct_counts', count(*), sum(converted_opportunities)::DECIMAL(38, 2)
FROM {{crm/wide_distinct_counts}}
UNION ALL SELECT 'account_funnel', count(*), sum(converted_to_opp)::DECIMAL(38, 2)
FROM {{crm/account_funnel}}
UNION ALL SELECT 'fanout_safe_amounts', count(*), sum(arr_once)::DECIMAL(38, 2)
FROM {{crm/fanout_safe_amounts}}
UNION ALL SELECT 'accounts_by_industry', count(*), sum(account_count)::DECIMAL(38, 2)
FROM {{crm/accounts_by_industry}}
UNION ALL SELECT 'monthly_won_arr', count(*), sum(total_arr)::DECIMAL(38, 2)
FROM {{crm/monthly_won_arr}}
UNION ALL SELECT 'top_accounts_by_tcv', count(*), sum(total_tcv)::DECIMAL(38, 2)
FROM {{crm/top_accounts_by_tcv}}
