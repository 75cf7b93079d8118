WITH days AS (
    SELECT period_name, full_date
    FROM unnest(['mtd', 'qtd', 'ytd', 'last_3_months', 'last_6_months', 'last_12_months'])
        periods(period_name)
    LEFT JOIN (UNPIVOT (FROM rolling_calendar) ON COLUMNS('^in_') INTO NAME flag VALUE inside)
        ON flag = 'in_' || period_name AND inside
), used AS (
    SELECT period_name, min(full_date) AS first_date, max(full_date) AS last_date,
           count(event_id) AS event_count, count(*) FILTER (is_core_event = 1) AS core_events,
           count(DISTINCT user_id) AS active_users, count(DISTINCT account_id) AS active_accounts
    FROM days LEFT JOIN first_event_deliveries ON event_date = full_date GROUP BY ALL
), sold AS (
    SELECT period_name, count(deal_id) AS deals_created,
           sum(amount_eur)::DECIMAL(28, 2) AS created_eur
    FROM days LEFT JOIN clean_deals ON created_date = full_date GROUP BY ALL
)
SELECT * FROM used JOIN sold USING (period_name)
