-- The exact figures that approx_active_users estimates.
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, count(*) AS event_rows,
       count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM clean_product_events)
WHERE user_id IS NOT NULL AND event_date IS NOT NULL
  AND event_name_canonical IS DISTINCT FROM 'login'
GROUP BY ALL
