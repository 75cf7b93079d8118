SELECT account_id, iso_week, date_trunc('week', event_date)::DATE AS week_start,
       count(DISTINCT user_id) AS active_users
FROM clean_product_events
WHERE account_id IS NOT NULL AND user_id IS NOT NULL AND event_date IS NOT NULL
  AND event_name_canonical IS DISTINCT FROM 'login'
GROUP BY ALL
