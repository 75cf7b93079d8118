WITH members AS (
    SELECT account_id, strftime(created_at, '%Y-%m') AS cohort_month, created_at::DATE AS born,
           (SELECT as_of::DATE FROM reporting_instant) AS today
    FROM clean_accounts
), cells AS (
    SELECT cohort_month, unnest(generate_series(0, max(today - born) // 7))::INT AS week_no,
           count(*) AS cohort_size
    FROM members WHERE born <= today GROUP BY cohort_month
), visits AS (
    SELECT cohort_month, (event_date - born) // 7 AS week_no, account_id
    FROM members JOIN clean_product_events USING (account_id)
    WHERE event_date BETWEEN born AND today
)
SELECT cells.*, count(DISTINCT account_id) AS active_accounts,
       100 * active_accounts / cohort_size AS retention_rate
FROM cells LEFT JOIN visits USING (cohort_month, week_no) GROUP BY 1, 2, 3
