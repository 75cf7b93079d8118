SELECT user_id, u.account_id, full_name, email, job_role, user_status, is_admin, timezone, locale,
       created_at AS user_created_at, last_seen_at, days_since_last_seen, recency_band,
       is_orphaned_user, is_never_seen, is_role_imputed,
       segment AS account_segment, acquisition_channel AS account_acquisition_channel,
       country_code AS account_country_code, region AS account_region
FROM clean_users u LEFT JOIN dim_account a ON a.account_id = u.account_id
