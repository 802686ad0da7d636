SELECT *, row_number() OVER (ORDER BY account_count DESC, industry NULLS LAST)::INT AS place
FROM (SELECT industry, count(DISTINCT account_id) AS account_count FROM {{crm/wide_table}} GROUP BY ALL)
