WITH customers AS (
    SELECT region, count(*) AS account_count,
           count(*) FILTER (account_status = 'active') AS active_accounts,
           count(*) FILTER (is_churned = 1) AS churned_accounts,
           100 * avg(is_activated_7d) FILTER (trial_start_date IS NOT NULL) AS activation_rate,
           avg(engagement_score_raw) FILTER (account_status = 'active') AS mean_engagement
    FROM fact_account_activation GROUP BY ALL
), sales AS (
    SELECT region, 100 * avg(is_won) FILTER (status IN ('won', 'lost')) AS win_rate,
           (sum(amount_eur) FILTER (status = 'won'))::DECIMAL(28, 2) AS won_eur,
           (sum(amount_eur) FILTER (status = 'open'))::DECIMAL(28, 2) AS open_eur
    FROM fact_deals JOIN dim_account USING (account_id) GROUP BY ALL
)
SELECT * FROM customers LEFT JOIN sales USING (region)
