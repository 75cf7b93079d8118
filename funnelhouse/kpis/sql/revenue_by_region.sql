WITH placed AS (
    SELECT coalesce(sales_region, 'Unknown') AS territory, coalesce(market, 'Unknown') AS area,
           status, amount_eur
    FROM fact_deals LEFT JOIN dim_geography USING (country_code)
)
SELECT ['market', 'sales_region', 'total'][1 + grouping(territory) + grouping(area)] AS grain,
       coalesce(territory, 'All') AS sales_region, coalesce(area, 'All') AS market,
       count(*) AS deal_count, count(*) FILTER (status = 'won') AS won_deals,
       (sum(amount_eur) FILTER (status = 'won'))::DECIMAL(28, 2) AS won_eur,
       (sum(amount_eur) FILTER (status = 'open'))::DECIMAL(28, 2) AS open_eur,
       sum(amount_eur)::DECIMAL(28, 2) AS total_eur
FROM placed GROUP BY ROLLUP (territory, area)
