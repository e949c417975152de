-- The ids that have no match, or several.
SELECT problem, key_value, count(*) AS n_rows
FROM (
    SELECT 'recording_unlisted' AS problem, recording_name AS key_value
    FROM (SELECT DISTINCT sample_seq, recording_name FROM tracker_samples)
    ANTI JOIN tracked_subjects ON study_id = string_split(recording_name, '_')[2]
    UNION ALL
    SELECT 'keeper_unrecorded', study_id
    FROM tracked_roster ANTI JOIN tracker_samples ON study_id = string_split(recording_name, '_')[2]
    UNION ALL
    SELECT 'line_unlisted', sub_num
    FROM coded_trials ANTI JOIN coded_subjects ON study_id = sub_num WHERE sub_num <> 'Sub Num'
    UNION ALL
    SELECT 'score_unlisted', subj_id
    FROM comprehension_scores ANTI JOIN coded_subjects ON study_id = subj_id
    UNION ALL
    SELECT 'decision_unlisted', study_id
    FROM keeper_decisions ANTI JOIN coded_subjects USING (study_id)
    UNION ALL
    SELECT 'subject_undecided', study_id
    FROM coded_subjects ANTI JOIN keeper_decisions USING (study_id)
    UNION ALL
    SELECT 'score_repeated', subj_id
    FROM comprehension_scores QUALIFY count(*) OVER (PARTITION BY subj_id) > 1
)
GROUP BY ALL
