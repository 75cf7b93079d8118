-- The accounts with a trial, and the hours from its start to their first core event.
SELECT *,
       (epoch_us((SELECT min(event_timestamp) FROM clean_product_events e
                  WHERE e.account_id = a.account_id AND is_core_event = 1))
        - epoch_us(trial_start_date)) / 36e8 AS hours_taken
FROM dim_account a WHERE trial_start_date IS NOT NULL
