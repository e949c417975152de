-- The participants who pass the gates.
SELECT * FROM kept_roster SEMI JOIN response_window_clean USING (site, study_id)
