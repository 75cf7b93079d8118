SELECT upper(trim(g.country_code, ' ')) AS country_code,
       nullif(trim(g.country_name, ' '), '') AS country_name,
       nullif(trim(g.region, ' '), '') AS region,
       coalesce(nullif(trim(g.market, ' '), ''), 'UK & Ireland') AS market,
       nullif(trim(g.currency, ' '), '') AS currency,
       nullif(trim(g.sales_region, ' '), '') AS sales_region,
       batch_id, loaded_at
FROM stage_geography g
WHERE trim(g.country_code, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY upper(trim(g.country_code, ' '))
    ORDER BY loaded_at DESC, g.country_code, g.country_name NULLS FIRST, g.region NULLS FIRST,
             g.market NULLS FIRST, g.currency NULLS FIRST, g.sales_region NULLS FIRST, batch_id) = 1
