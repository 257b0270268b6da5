SELECT action_name, status, action_rows FROM action_value_by_status
