-- Every reload of the deals, reduced and cleaned on its own.
SELECT trim(d.deal_id, ' ') AS deal_id,
       nullif(trim(d.account_id, ' '), '') AS account_id,
       nullif(trim(d.owner_user_id, ' '), '') AS owner_user_id,
       nullif(trim(d.pipeline_id, ' '), '') AS pipeline_id,
       nullif(trim(d.current_stage_id, ' '), '') AS current_stage_id,
       lower(nullif(trim(d.status, ' '), '')) AS status,
       created_at, closed_at, last_stage_changed_at, amount,
       upper(nullif(trim(d.currency, ' '), '')) AS currency,
       upper(nullif(trim(d.country_code, ' '), '')) AS country_code,
       lower(nullif(trim(d.source_system, ' '), '')) AS source_system,
       batch_id, loaded_at,
       (coalesce(d.current_stage_id, '') = '')::INT AS is_stage_missing
FROM stage_deals d
WHERE trim(d.deal_id, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY batch_id, trim(d.deal_id, ' ')
    ORDER BY loaded_at DESC, d.deal_id, d.account_id NULLS FIRST, d.owner_user_id NULLS FIRST,
             d.pipeline_id NULLS FIRST, d.current_stage_id NULLS FIRST, d.status NULLS FIRST,
             created_at NULLS FIRST, closed_at NULLS FIRST, last_stage_changed_at NULLS FIRST,
             amount NULLS FIRST, d.currency NULLS FIRST, d.country_code NULLS FIRST,
             d.source_system NULLS FIRST) = 1
