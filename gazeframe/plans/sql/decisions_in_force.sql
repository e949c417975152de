-- Each participant's latest inclusion decision.
SELECT *, count(*) OVER (PARTITION BY study_id) AS n_decisions
FROM keeper_decisions
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY decided_at DESC, decision_id DESC) = 1
