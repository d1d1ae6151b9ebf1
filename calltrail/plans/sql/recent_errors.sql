SELECT DISTINCT * FROM service_logs
WHERE logged_at BETWEEN TIMESTAMP '2026-05-20 23:00:00' AND TIMESTAMP '2026-05-21 00:00:00'
  AND contains(message, 'ERROR')
