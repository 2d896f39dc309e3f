SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date, year(day)::SMALLINT AS year,
       quarter(day)::SMALLINT AS quarter, month(day)::SMALLINT AS month, strftime(day, '%b') AS month_name,
       dayofmonth(day)::SMALLINT AS day_of_month, isodow(day)::SMALLINT AS day_of_week,
       week(day)::SMALLINT AS week_of_year, isodow(day) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM $calendar_span)
