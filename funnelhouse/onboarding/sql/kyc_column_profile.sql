WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM kyc_enriched_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(cell) AS missing_count,
       (round(10000 * missing_count / count(*)) / 100)::DECIMAL(18, 2) AS missing_pct,
       count(DISTINCT cell) AS distinct_count,
       row_number() OVER (ORDER BY count(cell), column_name)::INT AS missing_rank
FROM cells GROUP BY 1
