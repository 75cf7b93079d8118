WITH current_rate AS (
    SELECT currency_code, arg_max(rate_to_eur, effective_from) AS rate
    FROM currency_rates WHERE effective_to IS NULL GROUP BY ALL
)
SELECT d.* EXCLUDE (is_stage_missing),
       round(amount::DECIMAL(26, 4) * rate, 2)::DECIMAL(18, 2) AS amount_eur,
       d.created_at::DATE AS created_date,
       closed_at::DATE AS closed_date,
       strftime(d.created_at, '%Y%m')::INT AS created_year_month,
       year(d.created_at)::INT AS created_year,
       year(d.created_at) || '-Q' || quarter(d.created_at) AS created_quarter,
       round((epoch_us(closed_at) - epoch_us(d.created_at)) / 864e8)::INT AS days_to_close,
       round((epoch_us((SELECT as_of FROM reporting_instant)) - epoch_us(last_stage_changed_at))
             / 864e8)::INT AS days_since_stage_change,
       (amount IS NULL)::INT AS is_amount_missing,
       is_stage_missing,
       (closed_at IS NOT NULL)::INT AS is_closed,
       (status IS NOT DISTINCT FROM 'won')::INT AS is_won,
       (status IS NOT DISTINCT FROM 'lost')::INT AS is_lost,
       (status IS NOT DISTINCT FROM 'open')::INT AS is_open,
       (a.account_id IS NULL)::INT AS is_account_unmapped,
       (rate IS NULL)::INT AS is_currency_unmapped
FROM deal_snapshots d
LEFT JOIN current_rate ON currency_code = d.currency
LEFT JOIN clean_accounts a ON a.account_id = d.account_id
WHERE d.batch_id = (SELECT max(batch_id) FROM stage_deals)
