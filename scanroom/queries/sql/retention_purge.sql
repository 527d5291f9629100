WITH ${shared/purged}
SELECT * FROM (${shared/deletion_counts})
