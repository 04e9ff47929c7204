SELECT * FROM point_in_time_features WHERE as_of_date = last_day(as_of_date)
