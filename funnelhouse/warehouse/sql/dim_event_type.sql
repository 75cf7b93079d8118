SELECT * FROM (VALUES
    ('login', 'Authentication', 0, 1, 'Login', 10),
    ('create_deal', 'Pipeline Mgmt', 1, 0, 'Create Deal', 20),
    ('log_activity', 'Activity Logging', 1, 0, 'Log Activity', 30),
    ('move_deal_stage', 'Pipeline Mgmt', 1, 0, 'Move Deal Stage', 40),
    ('enable_automation', 'Workflow Auto.', 1, 0, 'Enable Automation', 50),
    ('view_dashboard', 'Reporting', 0, 0, 'View Dashboard', 60),
    ('invite_user', 'Collaboration', 0, 0, 'Invite User', 70),
    ('unmapped', 'Unmapped', 0, 0, 'Unmapped Event', 999)
) event_types(event_name_canonical, feature_category, is_core_event, is_auth_event, display_label,
              sort_order)
