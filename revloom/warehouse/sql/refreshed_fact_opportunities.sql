WITH early_deals AS (FROM opportunities WHERE landed_on <= DATE '2024-11-30'),
early_accounts AS (FROM accounts WHERE landed_on <= DATE '2024-11-30'),
first_load AS (
    WITH opportunities AS (FROM early_deals), accounts AS (FROM early_accounts) FROM {{warehouse/fact_opportunities}}
), batch AS (
    FROM {{warehouse/fact_opportunities}}
    WHERE coalesce(updated_at > (SELECT max(updated_at) - 3 FROM first_load), true)
)
SELECT * FROM first_load ANTI JOIN batch USING (opportunity_id)
UNION ALL FROM batch
