SELECT from_antenna, to_antenna, count(*) AS handovers, count(DISTINCT id) AS devices
FROM handovers
GROUP BY ALL
