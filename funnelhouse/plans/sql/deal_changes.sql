WITH batches AS (
    SELECT DISTINCT batch_id, dense_rank() OVER (ORDER BY batch_id DESC) AS age FROM stage_deals
), states AS (
    SELECT * EXCLUDE (batch_id, loaded_at, is_stage_missing)
    FROM deal_snapshots JOIN batches USING (batch_id)
), gone AS (
    SELECT * EXCLUDE (age) FROM states WHERE age = 2
    EXCEPT SELECT * EXCLUDE (age) FROM states WHERE age = 1
), come AS (
    SELECT * EXCLUDE (age) FROM states WHERE age = 1
    EXCEPT SELECT * EXCLUDE (age) FROM states WHERE age = 2
)
SELECT coalesce(gone.deal_id, come.deal_id) AS deal_id,
       CASE WHEN gone.deal_id IS NULL THEN 'insert' WHEN come.deal_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       gone.status AS old_status, come.status AS new_status,
       gone.current_stage_id AS old_stage_id, come.current_stage_id AS new_stage_id,
       gone.closed_at AS old_closed_at, come.closed_at AS new_closed_at,
       gone.amount AS old_amount, come.amount AS new_amount
FROM gone FULL JOIN come ON come.deal_id = gone.deal_id
