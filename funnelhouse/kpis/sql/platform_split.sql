WITH labelled AS (
    SELECT * REPLACE (coalesce(platform, 'Unknown') AS platform),
           count(*) OVER (PARTITION BY event_year_month) AS in_month
    FROM fact_product_events
)
SELECT event_year_month, platform, count(*) AS event_count,
       count(*) FILTER (is_core_event = 1) AS core_events, count(DISTINCT user_id) AS user_count,
       count(DISTINCT account_id) AS account_count, 100 * count(*) / max(in_month) AS event_share
FROM labelled GROUP BY ALL
