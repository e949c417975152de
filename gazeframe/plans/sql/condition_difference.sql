-- Single minus Mixed looking per participant.
SELECT site, study_id, s.edu_years, s.lang_mix, s.prop AS prop_single, m.prop AS prop_mixed,
       s.prop - m.prop AS difference
FROM looking_time_analysis s JOIN looking_time_analysis m USING (site, study_id)
WHERE s.trial_type = 'Single' AND m.trial_type = 'Mixed'
