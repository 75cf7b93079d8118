SELECT account_id, account_name,
       coalesce(country_name, 'Unknown') AS country_name,
       coalesce(a.country_code, 'ZZ') AS country_code,
       coalesce(region, 'Unknown') AS region,
       coalesce(market, 'Unknown') AS market,
       coalesce(sales_region, 'Unknown') AS sales_region,
       city, industry, employee_band, segment, acquisition_channel, account_status,
       created_at AS account_created_at,
       strftime(created_at, '%Y%m%d')::INT AS account_created_date_sk,
       trial_start_date, trial_end_date, trial_duration_days, account_age_days,
       is_trial_date_missing, is_industry_imputed, is_country_unmapped,
       coalesce(account_status IN ('churned', 'cancelled'), false)::INT AS is_churned,
       coalesce((SELECT as_of FROM reporting_instant) BETWEEN trial_start_date AND trial_end_date,
                false)::INT AS is_in_trial,
       strftime(created_at, '%Y-%m') AS cohort_month,
       year(created_at)::INT AS cohort_year,
       quarter(created_at)::INT AS cohort_quarter
FROM clean_accounts a LEFT JOIN clean_geography g ON g.country_code = a.country_code
