SELECT lead_source, contract_status, count(DISTINCT account_id) AS accounts, count(DISTINCT lead_id) AS leads,
       count(DISTINCT opportunity_id) AS deals, count(DISTINCT contract_id) AS contracts,
       sum(arr) FILTER (deal_copy = 1) AS arr,
       sum(total_contract_value) FILTER (contract_copy = 1) AS total_contract_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_source, contract_status, opportunity_id) AS deal_copy,
           row_number() OVER (PARTITION BY lead_source, contract_status, contract_id) AS contract_copy
    FROM {{crm/wide_table}}
)
GROUP BY ALL
