SELECT event_id, source_event_id, account_id, user_id, event_name_canonical, event_date_sk,
       country_code, event_name_raw, feature_category, deal_id, source_system, platform,
       device_type, app_version, iso_week, event_year_month, is_core_event, is_auth_event,
       is_anonymous_event, is_account_missing, is_event_unmapped, 1 AS event_count, event_timestamp
FROM first_event_deliveries
