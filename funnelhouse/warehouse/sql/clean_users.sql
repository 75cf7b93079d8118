WITH kept AS (
    SELECT *,
           (epoch_us((SELECT as_of FROM reporting_instant)) - epoch_us(last_seen_at)) / 864e8
               AS unseen
    FROM stage_users
    WHERE batch_id = (SELECT max(batch_id) FROM stage_users) AND trim(user_id, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trim(user_id, ' ')
        ORDER BY loaded_at DESC, user_id, account_id NULLS FIRST, full_name NULLS FIRST,
                 email NULLS FIRST, job_role NULLS FIRST, user_status NULLS FIRST,
                 created_at NULLS FIRST, last_seen_at NULLS FIRST, timezone NULLS FIRST,
                 locale NULLS FIRST, is_admin NULLS FIRST) = 1
)
SELECT trim(u.user_id, ' ') AS user_id,
       nullif(trim(u.account_id, ' '), '') AS account_id,
       nullif(trim(u.full_name, ' '), '') AS full_name,
       lower(nullif(trim(u.email, ' '), '')) AS email,
       coalesce(lower(nullif(trim(u.job_role, ' '), '')), 'unknown') AS job_role,
       lower(nullif(trim(u.user_status, ' '), '')) AS user_status,
       u.created_at, last_seen_at,
       nullif(trim(u.timezone, ' '), '') AS timezone,
       lower(nullif(trim(u.locale, ' '), '')) AS locale,
       is_admin, u.batch_id, u.loaded_at,
       (coalesce(u.account_id, '') = '')::INT AS is_orphaned_user,
       (coalesce(u.job_role, '') = '')::INT AS is_role_imputed,
       (last_seen_at IS NULL)::INT AS is_never_seen,
       round(unseen)::INT AS days_since_last_seen,
       CASE WHEN unseen IS NULL THEN 'Never' WHEN unseen <= 7 THEN 'Active (0-7d)'
            WHEN unseen <= 14 THEN 'Recent (8-14d)' WHEN unseen <= 30 THEN 'Fading (15-30d)'
            ELSE 'Dormant (30d+)' END AS recency_band,
       (coalesce(u.account_id, '') <> '' AND a.account_id IS NULL)::INT AS is_account_unmapped
FROM kept u LEFT JOIN clean_accounts a ON a.account_id = trim(u.account_id, ' ')
