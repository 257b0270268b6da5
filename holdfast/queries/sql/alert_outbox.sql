-- Without the payload, which is free text.
SELECT request_id, party_id, action_name, reason_codes, evidence_ref
FROM action_execution JOIN recommended_actions USING (party_id, action_name)
WHERE success
