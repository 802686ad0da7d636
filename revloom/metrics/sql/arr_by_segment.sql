SELECT arr_month,
       CASE WHEN employee_count IS NULL THEN 'Unknown' WHEN employee_count < 500 THEN 'SMB'
            WHEN employee_count < 2000 THEN 'Mid-Market' ELSE 'Enterprise' END AS segment,
       12 * coalesce(sum(arr_usd), 0) AS annual_arr, count(*) AS contract_count
FROM {{warehouse/contract_months}} LEFT JOIN {{sources/latest_accounts}} USING (account_id)
GROUP BY ALL
