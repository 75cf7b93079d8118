WITH span AS (
    SELECT max(loaded_at)::DATE AS today,
           (strftime(max(loaded_at), '%m%d') = '0229')::INT AS leap,
           (today - INTERVAL 2 YEAR)::DATE + leap AS opening,
           (today + INTERVAL 1 YEAR)::DATE + leap AS closing
    FROM stage_product_events
), spine AS (
    SELECT today, unnest(generate_series(opening, closing, INTERVAL 1 DAY))::DATE AS d FROM span
)
SELECT d AS full_date, year(d)::INT AS year_number,
       dense_rank() OVER (ORDER BY year(d))::INT AS year_index,
       'Q' || quarter(d) AS quarter_label,
       month(d)::INT AS month_number, strftime(d, '%b') AS month_short,
       strftime(d, '%Y-%m') AS year_month, strftime(d, '%Y%m')::INT AS year_month_key,
       dense_rank() OVER (ORDER BY strftime(d, '%Y%m'))::INT AS year_month_index,
       day(d)::INT AS day_of_month, isodow(d)::INT AS weekday_number,
       strftime(d, '%a') AS weekday_short, isodow(d) > 5 AS is_weekend,
       date_trunc('week', d)::DATE AS week_start, date_trunc('week', d)::DATE + 6 AS week_end,
       week(d)::INT AS iso_week_number, isoyear(d)::INT AS iso_year,
       strftime(d, '%G-W%V') AS iso_year_week, strftime(d, '%G%V')::INT AS iso_year_week_key,
       dense_rank() OVER (ORDER BY strftime(d, '%G%V'))::INT AS year_week_index,
       date_diff('month', d, today) BETWEEN 0 AND 2 AS in_last_3_months,
       date_diff('month', d, today) BETWEEN 0 AND 5 AS in_last_6_months,
       date_diff('month', d, today) BETWEEN 0 AND 11 AS in_last_12_months,
       d <= today AND year(d) = year(today) AND month(d) = month(today) AS in_mtd,
       d <= today AND year(d) = year(today) AND quarter(d) = quarter(today) AS in_qtd,
       d <= today AND year(d) = year(today) AS in_ytd
FROM spine
