WHERE f.departure_sched_time >= TIMESTAMP ':as_of 00:00:00'
  AND f.departure_sched_time < TIMESTAMP ':as_of 00:00:00' + INTERVAL 1 DAY
