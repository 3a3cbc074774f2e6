SELECT id, max(s.reported_at) AS reported_at, arg_max(s.state, s.reported_at) AS state,
       max(s.reported_at) FILTER (s.state = 'error') AS last_error_at
FROM status_instants s
GROUP BY id
