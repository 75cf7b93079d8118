WITH signups AS (
    SELECT account_id, created_at::DATE AS born FROM clean_accounts
), worked AS (
    SELECT account_id, min(event_date) AS first_work, count(*) AS works
    FROM first_event_deliveries JOIN signups USING (account_id)
    WHERE deal_id IS NOT NULL AND event_date - born BETWEEN 0 AND 14 GROUP BY ALL
), opened AS (
    SELECT account_id, min(created_date) AS first_opening, count(*) AS openings
    FROM clean_deals JOIN signups USING (account_id)
    WHERE created_date - born BETWEEN 0 AND 14 GROUP BY ALL
)
SELECT account_id, born AS created_date, first_work AS first_core_event_date,
       first_opening AS first_deal_date,
       CASE WHEN first_work > first_opening THEN first_work
            WHEN first_work <= first_opening THEN first_opening END AS activation_date,
       activation_date IS NOT NULL AS is_activated,
       (activation_date - born)::INT AS time_to_value_days,
       coalesce(works, 0) AS core_events_in_first_14_days,
       coalesce(openings, 0) AS deals_in_first_14_days
FROM signups LEFT JOIN worked USING (account_id) LEFT JOIN opened USING (account_id)
