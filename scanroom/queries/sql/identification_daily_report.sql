SELECT account_username, count(*) AS n_events, concat(account_username, ' = ', count(*)) AS line
FROM (${shared/daily_work})
WHERE report = 'identification' AND event_day = ${shared/now}::DATE - 1
GROUP BY account_username
