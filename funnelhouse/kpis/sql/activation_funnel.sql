SELECT step_name, step_no,
       (SELECT count(DISTINCT account_id) FROM clean_product_events
        JOIN trial_accounts USING (account_id) WHERE event_name_canonical = step_name)
           AS accounts_with_event,
       (SELECT count(*) FROM trial_accounts) AS trial_accounts,
       (SELECT 100 * avg((account_id IN (
            SELECT account_id FROM clean_product_events
            WHERE event_name_canonical = step_name AND account_id IS NOT NULL))::INT)
        FROM trial_accounts) AS completion_rate
FROM (VALUES ('login', 1), ('create_deal', 2), ('log_activity', 3), ('move_deal_stage', 4),
             ('enable_automation', 5)) steps(step_name, step_no)
