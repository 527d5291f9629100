WITH ${shared/purged}
SELECT * EXCLUDE (goes) FROM judged_record WHERE NOT goes
