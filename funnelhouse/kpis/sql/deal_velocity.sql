WITH closed AS (
    SELECT d.*, (epoch_us(closed_at) - epoch_us(created_at)) / 864e8 AS taken
    FROM deals_with_accounts d JOIN clean_deals c ON c.deal_id = d.deal_id
    WHERE d.status IN ('won', 'lost') AND d.days_to_close IS NOT NULL
)
SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS closed_deals,
       avg(taken) AS mean_days
FROM closed
UNPIVOT INCLUDE NULLS (v FOR slice_by IN (pipeline_id, country_code, created_quarter, segment))
GROUP BY ALL
