-- The live copies of each trial message within ten minutes, in DuckDB's dialect.
SELECT trial.partition_no, trial.msg_offset,
       count(live.sent_at) AS matches, min(live.sent_at) AS first_match_at
FROM (SELECT * FROM patient_messages WHERE topic = 'patients_trial') AS trial
LEFT JOIN (SELECT * FROM patient_messages WHERE topic = 'patients_live') AS live
    ON live.msg_key = trial.msg_key
    AND live.msg_value = trial.msg_value
    AND live.sent_at >= trial.sent_at - INTERVAL 600 SECOND
    AND live.sent_at <= trial.sent_at + INTERVAL 600 SECOND
GROUP BY ALL
