WITH stages AS (
    SELECT pipeline_id, current_stage_id, count(*) AS here FROM fact_deals
    WHERE pipeline_id IS NOT NULL AND current_stage_id IS NOT NULL GROUP BY ALL
), onward AS (
    SELECT *, (SELECT count(*) FROM fact_deals d WHERE d.pipeline_id = s.pipeline_id
               AND d.current_stage_id > s.current_stage_id) AS beyond
    FROM stages s
)
SELECT pipeline_id, current_stage_id,
       row_number() OVER (PARTITION BY pipeline_id ORDER BY current_stage_id)::INT AS stage_no,
       here AS deals_at_stage, here + beyond AS deals_reached, beyond AS deals_advanced,
       100 * nullif(beyond, 0) / (here + beyond) AS conversion_rate
FROM onward
