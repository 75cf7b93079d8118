SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS full_date,
       isodow(d)::INT AS day_of_week_num, dayname(d) AS day_name, day(d)::INT AS day_of_month,
       week(d)::INT AS week_of_year, strftime(d, '%G-%V') AS iso_week_label,
       month(d)::INT AS month_number, monthname(d) AS month_name,
       strftime(d, '%Y-%m') AS month_label,
       quarter(d)::INT AS quarter_number, year(d) || '-Q' || quarter(d) AS quarter_label,
       year(d)::INT AS year_number,
       (isodow(d) > 5)::INT AS is_weekend, (isodow(d) <= 5)::INT AS is_weekday,
       year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter
FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) spine(d)
