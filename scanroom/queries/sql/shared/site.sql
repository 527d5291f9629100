CASE
    WHEN batch_scanner_name IN ('scan_sim_1', 'scan_sim_2', 'scan_sim_3') THEN 'cardiff'
    WHEN batch_scanner_name = 'scan_ni' THEN 'belfast'
    WHEN batch_scanner_name = 'scan_scot' THEN 'scotland'
    ELSE 'other'
END
