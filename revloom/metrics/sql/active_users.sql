WITH user_days AS (SELECT DISTINCT user_id, ts::DATE AS day FROM run_events),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM user_days
)
SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS dau,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS wau, count(DISTINCT user_id) AS mau
FROM calendar LEFT JOIN user_days ON day <= activity_date AND day > activity_date - 30
GROUP BY activity_date
