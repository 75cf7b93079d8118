-- The clean events, each with its place among the dated deliveries of its id.
WITH kinds(name, category, core, spellings) AS (VALUES
    ('login', 'Authentication', 0, ['Login', 'user_login', 'USER_LOGIN']),
    ('create_deal', 'Pipeline Management', 1, ['Create_Deal', 'CREATE_DEAL']),
    ('log_activity', 'Activity Logging', 1, ['Log_Activity', 'LOG_ACTIVITY']),
    ('move_deal_stage', 'Pipeline Management', 1, ['Move_Deal_Stage', 'MOVE_DEAL_STAGE']),
    ('enable_automation', 'Workflow Automation', 1, ['Enable_Automation', 'ENABLE_AUTOMATION']),
    ('view_dashboard', 'Reporting', 0, ['ViewDashboard', 'VIEW_DASHBOARD']),
    ('invite_user', 'Collaboration', 0, ['Invite_User', 'INVITE_USER'])
), aliases AS (
    SELECT name, category, core, unnest(list_append(spellings, name)) AS spelling FROM kinds
), genuine AS (
    SELECT *, nullif(trim(event_id, ' '), '') AS id, nullif(trim(event_name, ' '), '') AS raw,
           coalesce(event_date, event_timestamp)::DATE AS dated
    FROM stage_product_events WHERE coalesce(is_test_event, 0) = 0
)
SELECT coalesce(id, 'SYS-') AS event_id,
       id AS source_event_id,
       raw AS event_name_raw,
       coalesce(name, lower(raw)) AS event_name_canonical,
       coalesce(category, 'Unmapped') AS feature_category,
       coalesce(core, 0) AS is_core_event,
       nullif(trim(e.user_id, ' '), '') AS user_id,
       nullif(trim(e.account_id, ' '), '') AS account_id,
       nullif(trim(e.deal_id, ' '), '') AS deal_id,
       event_timestamp, ingested_at,
       dated AS event_date,
       strftime(dated, '%G-%V') AS iso_week,
       strftime(dated, '%Y%m')::INT AS event_year_month,
       lower(nullif(trim(e.platform, ' '), '')) AS platform,
       lower(nullif(trim(e.device_type, ' '), '')) AS device_type,
       nullif(trim(e.app_version, ' '), '') AS app_version,
       upper(nullif(trim(e.country_code, ' '), '')) AS country_code,
       lower(nullif(trim(e.source_system, ' '), '')) AS source_system,
       batch_id, loaded_at,
       (coalesce(e.user_id, '') = '')::INT AS is_anonymous_event,
       (coalesce(e.account_id, '') = '')::INT AS is_account_missing,
       (coalesce(e.deal_id, '') = '')::INT AS is_deal_unlinked,
       (name IS NULL)::INT AS is_event_unmapped,
       coalesce(lower(raw) IN ('login', 'user_login'), false)::INT AS is_auth_event,
       row_number() OVER (
           PARTITION BY id, dated IS NULL
           ORDER BY batch_id, e.event_id, event_name NULLS FIRST, e.user_id NULLS FIRST,
                    e.account_id NULLS FIRST, e.deal_id NULLS FIRST, event_timestamp NULLS FIRST,
                    ingested_at NULLS FIRST, e.event_date NULLS FIRST, e.platform NULLS FIRST,
                    e.device_type NULLS FIRST, e.app_version NULLS FIRST,
                    e.country_code NULLS FIRST, is_test_event NULLS FIRST,
                    e.source_system NULLS FIRST) AS delivery_no
FROM genuine e LEFT JOIN aliases ON spelling = raw
