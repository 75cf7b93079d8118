WITH batches AS (
    SELECT batch_id, date_trunc('month', min(loaded_at)) AS began FROM stage_accounts GROUP BY 1
), openings AS (
    SELECT began, min(batch_id) AS batch_id FROM batches GROUP BY 1
), base AS (
    SELECT strftime(this.began, '%Y-%m') AS month_label, 'all' AS "all", a.*,
           coalesce(later.account_status IN ('churned', 'cancelled'), false) AS gone
    FROM openings this
    JOIN openings following_month ON following_month.began = this.began + INTERVAL 1 MONTH
    JOIN account_snapshots a ON a.batch_id = this.batch_id AND a.account_status = 'active'
    LEFT JOIN account_snapshots later
        ON later.batch_id = following_month.batch_id AND later.account_id = a.account_id
)
SELECT month_label, slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS active_at_start,
       count(*) FILTER (gone) AS churned_accounts, 100 * avg(gone::INT) AS churn_rate
FROM base
UNPIVOT INCLUDE NULLS (v FOR slice_by IN ("all", segment, country_code, acquisition_channel,
                                          industry, employee_band))
GROUP BY ALL
