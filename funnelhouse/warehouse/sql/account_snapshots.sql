-- Every reload of the accounts, reduced and cleaned on its own.
SELECT trim(a.account_id, ' ') AS account_id,
       nullif(trim(a.account_name, ' '), '') AS account_name,
       upper(nullif(trim(a.country_code, ' '), '')) AS country_code,
       nullif(trim(a.city, ' '), '') AS city,
       coalesce(nullif(trim(a.industry, ' '), ''), 'Unknown') AS industry,
       nullif(trim(a.employee_band, ' '), '') AS employee_band,
       lower(nullif(trim(a.segment, ' '), '')) AS segment,
       created_at, trial_start_date, trial_end_date,
       lower(nullif(trim(a.account_status, ' '), '')) AS account_status,
       replace(lower(nullif(trim(a.acquisition_channel, ' '), '')), '-', '_')
           AS acquisition_channel,
       batch_id, loaded_at,
       (trial_start_date IS NULL)::INT AS is_trial_date_missing,
       (trial_end_date IS NULL)::INT AS is_trial_end_missing,
       (coalesce(a.industry, '') = '')::INT AS is_industry_imputed
FROM stage_accounts a
WHERE trim(a.account_id, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY batch_id, trim(a.account_id, ' ')
    ORDER BY loaded_at DESC, a.account_id, a.account_name NULLS FIRST, a.country_code NULLS FIRST,
             a.city NULLS FIRST, a.industry NULLS FIRST, a.employee_band NULLS FIRST,
             a.segment NULLS FIRST, created_at NULLS FIRST, trial_start_date NULLS FIRST,
             trial_end_date NULLS FIRST, a.account_status NULLS FIRST,
             a.acquisition_channel NULLS FIRST) = 1
