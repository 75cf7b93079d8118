WITH remembered AS (
    SELECT account_id, user_id, event_date + unnest(generate_series(0, 30))::INT AS report_date
    FROM clean_product_events WHERE account_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT account_id, report_date, count(DISTINCT user_id) AS active_users
FROM remembered WHERE isodow(report_date) = 1 GROUP BY ALL
