SELECT party_id, action_type, rule_id FROM contact_triggers JOIN rule_scopes USING (rule_id)
