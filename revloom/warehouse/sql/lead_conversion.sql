WITH each_lead AS {{sources/latest_leads}},
counts AS (
    SELECT account_id, count(*) AS leads, count(*) FILTER (is_converted) AS converted FROM each_lead GROUP BY ALL
), firsts AS (
    SELECT * FROM each_lead WHERE is_converted
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY converted_at NULLS LAST, lead_id) = 1
)
SELECT account_id, coalesce(leads, 0) AS lead_count, coalesce(converted, 0) AS converted_count,
       lead_id, lead_source, lead_type, converted_opportunity_id, converted_at
FROM (SELECT DISTINCT account_id FROM accounts)
LEFT JOIN counts USING (account_id)
LEFT JOIN firsts USING (account_id)
