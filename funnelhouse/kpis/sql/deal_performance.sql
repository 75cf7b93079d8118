SELECT slice_by, coalesce(v, 'Unknown') AS slice_value,
       count(*) FILTER (status = 'won') AS won_deals,
       count(*) FILTER (status = 'lost') AS lost_deals,
       100 * won_deals / count(*) AS win_rate,
       (sum(amount_eur) FILTER (status = 'won'))::DECIMAL(28, 2) AS won_eur,
       avg(amount_eur) FILTER (status = 'won') AS average_deal_value
FROM deals_with_accounts
UNPIVOT INCLUDE NULLS (v FOR slice_by IN (pipeline_id, country_code, created_quarter, source_system,
                                          segment, acquisition_channel, industry))
WHERE status IN ('won', 'lost') GROUP BY 1, 2
