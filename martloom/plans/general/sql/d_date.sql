SELECT *, (day_of_month = 1) IS TRUE AS is_month_start,
       (day_of_month = day(last_day(full_date))) IS TRUE AS is_month_end
FROM ${date_dimension}
