SELECT deal_id, coalesce(account_id, 'UNKNOWN') AS account_id, owner_user_id,
       coalesce(country_code, 'ZZ') AS country_code,
       strftime(created_at, '%Y%m%d')::INT AS created_date_sk,
       strftime(closed_at, '%Y%m%d')::INT AS closed_date_sk,
       pipeline_id, current_stage_id, status, source_system, amount, currency, amount_eur,
       days_to_close, days_since_stage_change, is_won, is_lost, is_open, is_closed,
       is_amount_missing, is_stage_missing, created_year_month, created_year, created_quarter
FROM clean_deals WHERE created_at IS NOT NULL
