SELECT suppression_rule_name, actions_blocked AS action_rows, expected_value_forgone AS total_ev
FROM suppression_audit
