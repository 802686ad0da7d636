SELECT account_id, updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to,
       (row_number() OVER in_order)::INT AS version_no, lead(updated_at) OVER in_order IS NULL AS is_current,
       * EXCLUDE (account_id, updated_at)
FROM (SELECT DISTINCT * EXCLUDE (landed_on) FROM accounts)
WINDOW in_order AS (PARTITION BY account_id ORDER BY updated_at)
