SELECT slice_by, coalesce(v, 'Unknown') AS slice_value,
       coalesce(current_stage_id, 'Unknown') AS current_stage_id, count(*) AS open_deals,
       count(*) - count(amount_eur) AS unvalued_deals, sum(amount_eur)::DECIMAL(28, 2) AS open_eur
FROM deals_with_accounts
UNPIVOT INCLUDE NULLS (v FOR slice_by IN (pipeline_id, country_code, owner_user_id, segment))
WHERE status = 'open' GROUP BY 1, 2, 3
