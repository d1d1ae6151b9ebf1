SELECT log_seq, id, concat_ws('-', year, month, day) AS old_date, left(start_time, 10) AS new_date,
       (year, month) <> (start_time[1:4], start_time[6:7]) AS crosses_month
FROM audit_logs
WHERE try_cast(new_date AS DATE)::VARCHAR = new_date AND new_date <> old_date
