WITH RECURSIVE kept AS (
    FROM {{sources/latest_contracts}}
    WHERE contract_status IN ('Activated', 'Signed', 'Expired') AND account_id IS NOT NULL AND start_date < end_date
), linked AS (
    SELECT later.contract_id, later.start_date, min(earlier.contract_id) AS predecessor_id
    FROM kept later
    LEFT JOIN kept earlier ON earlier.account_id = later.account_id AND earlier.end_date = later.start_date
    GROUP BY ALL
), chains AS (
    SELECT contract_id, predecessor_id, contract_id AS first_contract_id, start_date AS chain_start, 0 AS renewal_no
    FROM linked WHERE predecessor_id IS NULL
    UNION ALL
    SELECT linked.contract_id, linked.predecessor_id, first_contract_id, chain_start, renewal_no + 1
    FROM linked JOIN chains ON linked.predecessor_id = chains.contract_id
)
SELECT *, EXISTS (FROM linked WHERE linked.predecessor_id = chains.contract_id) AS is_renewed FROM chains
