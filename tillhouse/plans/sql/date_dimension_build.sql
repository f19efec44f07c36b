-- The calendar from 2020 to 2030, with the days that have sales.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name, week(d)::INT AS week,
    day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week, dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend, false AS is_holiday, (year(d) + (month(d) >= 7)::INT)::INT AS fiscal_year,
    ((quarter(d) + 1) % 4 + 1)::INT AS fiscal_quarter,
    EXISTS (FROM fact_sales f WHERE f.date_key = strftime(d, '%Y%m%d')::INT) AS has_sales
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) calendar (d)
