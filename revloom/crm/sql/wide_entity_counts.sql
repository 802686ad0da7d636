SELECT industry, count(*) AS wide_rows, count(DISTINCT account_id) AS account_count,
       count(DISTINCT lead_id) AS lead_count, count(DISTINCT opportunity_id) AS opportunity_count,
       count(DISTINCT contract_id) AS contract_count
FROM {{crm/wide_table}}
GROUP BY ALL
