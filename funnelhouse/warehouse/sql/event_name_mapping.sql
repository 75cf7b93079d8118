SELECT event_name_raw, event_name_canonical, feature_category, is_core_event, is_event_unmapped,
       count(*) AS event_count
FROM clean_product_events GROUP BY ALL
