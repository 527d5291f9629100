SELECT report, account_id, account_username, n_events
FROM (${qa_cohort_backfill})
JOIN (VALUES ('weekly', 7), ('monthly', 31)) AS variant (report, days_back)
  ON cohort_day = ${shared/now}::DATE - days_back
