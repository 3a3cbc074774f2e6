SELECT id, count(*) AS messages, count(*) - count(used_at) AS untimed, count(*) FILTER (lead > 0) AS ahead,
       count(*) FILTER (lead < -86400) AS behind, max(lead) AS max_lead_seconds
FROM (SELECT *, date_diff('second', received_at, used_at) AS lead FROM dated_messages WHERE id IS NOT NULL)
GROUP BY id
HAVING untimed + ahead + behind > 0
