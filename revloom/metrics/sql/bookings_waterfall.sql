WITH bookings AS (
    SELECT date_trunc('quarter', close_date)::DATE AS close_quarter, amount,
           account_id IS NULL OR row_number() OVER (PARTITION BY account_id ORDER BY close_date, opportunity_id) = 1
               AS is_new
    FROM {{sources/latest_opportunities}}
    WHERE NOT is_deleted AND is_won AND close_date IS NOT NULL
), quarters AS (
    SELECT close_quarter, coalesce(sum(amount) FILTER (is_new), 0) AS new_bookings,
           coalesce(sum(amount) FILTER (NOT is_new), 0) AS repeat_bookings
    FROM bookings GROUP BY ALL
)
SELECT close_quarter,
       coalesce(sum(new_bookings + repeat_bookings)
           OVER (ORDER BY close_quarter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_total,
       new_bookings, repeat_bookings, opening_total + new_bookings + repeat_bookings AS closing_total
FROM quarters
