SELECT report, event_day, account_username, count(*) AS n_events
FROM (${shared/daily_work})
WHERE event_day < ${shared/now}::DATE
GROUP BY ALL
