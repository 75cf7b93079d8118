WITH typed AS (
    SELECT coalesce(t.event_name_canonical, 'unmapped') AS kind, account_id, user_id
    FROM fact_product_events e
    LEFT JOIN dim_event_type t ON t.event_name_canonical = e.event_name_canonical
)
SELECT t.*, count(kind) AS event_count, count(DISTINCT account_id) AS account_count,
       count(DISTINCT user_id) AS user_count
FROM dim_event_type t LEFT JOIN typed ON kind = event_name_canonical GROUP BY ALL
