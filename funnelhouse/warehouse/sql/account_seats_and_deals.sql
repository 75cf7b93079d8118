WITH recent AS (
    SELECT account_id, count(DISTINCT user_id) AS people FROM first_event_deliveries
    WHERE event_date >= (SELECT as_of::DATE - 30 FROM reporting_instant) GROUP BY ALL
), sales AS (
    SELECT account_id, count(*) AS total_deals,
           count(*) FILTER (status = 'open') AS open_deals,
           count(*) FILTER (status = 'won') AS won_deals,
           sum(amount_eur)::DECIMAL(28, 2) AS total_pipeline_eur,
           max(days_since_stage_change) AS stalest
    FROM fact_deals GROUP BY ALL
), team AS (
    SELECT account_id, count(*) AS seats, count(*) FILTER (user_status = 'active') AS accepted,
           sum(is_admin)::BIGINT AS admins
    FROM clean_users GROUP BY ALL
)
SELECT account_id, coalesce(people, 0) AS active_users_30d,
       total_deals, open_deals, won_deals, total_pipeline_eur,
       seats AS total_users_provisioned, accepted AS active_users_total, admins AS admin_user_count,
       (round(1000 * coalesce(people, 0) / seats) / 10)::DECIMAL(18, 1) AS seat_utilisation_rate,
       stalest AS max_days_since_stage_change
FROM clean_accounts
LEFT JOIN recent USING (account_id)
LEFT JOIN sales USING (account_id)
LEFT JOIN team USING (account_id)
