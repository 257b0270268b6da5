SELECT action_name, category, action_rows, total_ev
FROM action_value_by_status JOIN action_catalog USING (action_name)
WHERE status = 'RECOMMENDED' AND needs_supervisor
