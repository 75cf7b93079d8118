SELECT a.*,
       (g.country_code IS NULL)::INT AS is_country_unmapped,
       round((epoch_us((SELECT as_of FROM reporting_instant)) - epoch_us(created_at)) / 864e8)::INT
           AS account_age_days,
       round((epoch_us(trial_end_date) - epoch_us(trial_start_date)) / 864e8)::INT
           AS trial_duration_days
FROM account_snapshots a LEFT JOIN clean_geography g ON g.country_code = a.country_code
WHERE a.batch_id = (SELECT max(batch_id) FROM stage_accounts)
