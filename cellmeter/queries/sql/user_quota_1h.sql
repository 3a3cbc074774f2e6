SELECT *, CASE WHEN total_bytes > quota THEN 'fraude' WHEN total_bytes <= quota THEN ' no fraude' END AS fraude
FROM account_hours
