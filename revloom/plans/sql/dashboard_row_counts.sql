SELECT 'net_new_arr_vs_plan' AS metric, 'revenue' AS dashboard, count(*) AS row_count
FROM {{metrics/net_new_arr_vs_plan}}
UNION ALL SELECT 'arr_by_segment', 'revenue', count(*) FROM {{metrics/arr_by_segment}}
UNION ALL SELECT 'bookings_waterfall', 'revenue', count(*) FROM {{metrics/bookings_waterfall}}
UNION ALL SELECT 'lead_to_close_funnel', 'revenue', count(*) FROM {{metrics/lead_to_close_funnel}}
UNION ALL SELECT 'active_users', 'adoption', count(*) FROM {{metrics/active_users}}
UNION ALL SELECT 'connections_by_workspace', 'adoption', count(*) FROM {{metrics/connections_by_workspace}}
UNION ALL SELECT 'run_volume_trend', 'adoption', count(*) FROM {{metrics/run_volume_trend}}
UNION ALL SELECT 'top_connectors', 'adoption', count(*) FROM {{metrics/top_connectors}}
UNION ALL SELECT 'open_deals_by_stage', 'deals', count(*) FROM {{metrics/open_deals_by_stage}}
UNION ALL SELECT 'quota_coverage', 'deals', count(*) FROM {{metrics/quota_coverage}}
UNION ALL SELECT 'days_in_stage', 'deals', count(*) FROM {{metrics/days_in_stage}}
UNION ALL SELECT 'at_risk_opportunities', 'deals', count(*) FROM {{metrics/at_risk_opportunities}}
UNION ALL SELECT 'tickets_by_category', 'support', count(*) FROM {{metrics/tickets_by_category}}
UNION ALL SELECT 'first_response_percentiles', 'support', count(*) FROM {{metrics/first_response_percentiles}}
UNION ALL SELECT 'csat_trend', 'support', count(*) FROM {{metrics/csat_trend}}
UNION ALL SELECT 'escalation_rate', 'support', count(*) FROM {{metrics/escalation_rate}}
