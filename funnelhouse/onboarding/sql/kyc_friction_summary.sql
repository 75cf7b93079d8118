SELECT friction, friction_no, count(event_id) AS event_count,
       count(*) FILTER (status = ending) AS affected_events,
       (round(1000 * affected_events / nullif(event_count, 0)) / 10)::DECIMAL(18, 1) AS affected_pct
FROM (VALUES ('document', 1, [4, 5], 'fail'), ('technical', 2, [4, 5, 6, 7], 'fail'),
             ('process', 3, [2, 3, 8], 'abandon')) kinds(friction, friction_no, steps, ending)
LEFT JOIN kyc_enriched_events ON list_contains(steps, step_no) GROUP BY 1, 2
