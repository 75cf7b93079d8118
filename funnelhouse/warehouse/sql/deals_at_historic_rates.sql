WITH valued AS (
    SELECT d.*,
           (SELECT arg_max(rate_to_eur, effective_from) FROM currency_rates
            WHERE currency_code = d.currency AND effective_from <= d.created_date
              AND (effective_to IS NULL OR effective_to > d.created_date)) AS rate
    FROM clean_deals d
    WHERE currency IS NOT NULL AND amount IS NOT NULL AND created_date IS NOT NULL
)
SELECT currency, created_quarter, count(*) AS deal_count, count(*) - count(rate) AS unpriced_deals,
       sum(round(amount::DECIMAL(26, 4) * rate, 2))::DECIMAL(28, 2) AS historic_eur,
       sum(amount_eur)::DECIMAL(28, 2) AS current_eur
FROM valued GROUP BY ALL
