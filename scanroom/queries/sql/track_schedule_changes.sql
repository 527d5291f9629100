WITH ${shared/schedule_files}
SELECT present.owner,
       CASE WHEN newest.text IS NULL THEN 'first'
            WHEN newest.text = present.text THEN 'same'
            ELSE 'changed' END AS outcome,
       newest.rel_path AS previous_path,
       oldest.rel_path AS dropped_path,
       coalesce(newest.n_saved, 0) + (outcome <> 'same')::INT - (dropped_path IS NOT NULL)::INT
           AS n_versions
FROM present
LEFT JOIN saved AS newest ON newest.owner = present.owner AND newest.number = newest.n_saved
LEFT JOIN saved AS oldest
       ON oldest.owner = present.owner AND oldest.number = 1 AND oldest.n_saved >= 50
