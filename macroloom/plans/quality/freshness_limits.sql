SELECT * FROM (
    VALUES ('D', 3, 7, 3, 7), ('B', 3, 7, 3, 7), ('W', 7, 14, 7, 14), ('M', 60, 120, 30, 60),
           ('Q', 120, 215, 60, 120), ('A', 365, 730, 365, 730)
) limits(frequency, warning_days, stale_days, alert_warning_days, alert_stale_days)
