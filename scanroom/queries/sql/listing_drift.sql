SELECT area, rel_path,
       CASE change_type WHEN 'created' THEN 'missed_removal' ELSE 'missed_arrival' END AS finding,
       event_time AS last_event_time
FROM (${shared/last_changes}) LEFT JOIN file_listing USING (area, rel_path)
WHERE (change_type = 'created') = (mtime IS NULL)
