WITH a AS {{sources/latest_accounts}}, l AS {{sources/latest_leads}}, o AS {{sources/latest_opportunities}},
results(model_name, column_name, check_name, failures) AS (
    VALUES
    ('stg_accounts', 'account_id', 'not_null', (SELECT count(*) - count(account_id) FROM a)),
    ('stg_accounts', 'account_name', 'not_null', (SELECT count(*) - count(account_name) FROM a)),
    ('stg_accounts', 'updated_at', 'not_null', (SELECT count(*) - count(updated_at) FROM a)),
    ('stg_leads', 'lead_id', 'not_null', (SELECT count(*) - count(lead_id) FROM l)),
    ('stg_leads', 'is_converted', 'not_null', (SELECT count(*) - count(is_converted) FROM l)),
    ('stg_opportunities', 'opportunity_id', 'not_null', (SELECT count(*) - count(opportunity_id) FROM o)),
    ('stg_opportunities', 'stage_name', 'not_null', (SELECT count(*) - count(stage_name) FROM o)),
    ('stg_opportunities', 'amount', 'not_null', (SELECT count(*) - count(amount) FROM o)),
    ('stg_accounts', 'account_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM a GROUP BY account_id HAVING count(*) > 1))),
    ('stg_leads', 'lead_id', 'unique', (SELECT count(*) FROM (SELECT 1 FROM l GROUP BY lead_id HAVING count(*) > 1))),
    ('stg_opportunities', 'opportunity_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM o GROUP BY opportunity_id HAVING count(*) > 1))),
    ('stg_leads', 'account_id', 'relationships',
        (SELECT count(account_id) FROM l ANTI JOIN a USING (account_id) WHERE is_converted)),
    ('stg_accounts', 'account_type', 'accepted_values',
        (SELECT count(DISTINCT account_type) FROM a
         WHERE account_type NOT IN ('Customer', 'Prospect', 'Partner', 'Reseller', 'Competitor', 'Other'))),
    ('stg_opportunities', 'stage_name', 'accepted_values',
        (SELECT count(*) FROM {{quality/unlisted_values}}
         WHERE column_name = 'stage_name' AND bad_value IN (SELECT stage_name FROM o))),
    ('fact_arr', 'arr_usd', 'no_negative_arr', (SELECT count(*) FROM {{quality/negative_arr}})),
    ('stg_leads', 'converted_at', 'conversion_order', (SELECT count(*) FROM {{quality/early_conversions}})),
    ('fact_usage', 'active_recipes', 'active_within_total', (SELECT count(*) FROM {{quality/excess_active_recipes}}))
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
