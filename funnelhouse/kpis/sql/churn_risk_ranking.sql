SELECT account_id,
       row_number() OVER (ORDER BY days_since_last_core_event DESC NULLS FIRST,
                                   engagement_score_raw, account_id) AS risk_rank,
       row_number() OVER (PARTITION BY segment
                          ORDER BY days_since_last_core_event DESC NULLS FIRST,
                                   engagement_score_raw, account_id) AS segment_rank,
       account_name, segment, days_since_last_core_event, engagement_score_raw, health_band,
       activity_risk_band
FROM fact_account_activation WHERE is_churned = 0
