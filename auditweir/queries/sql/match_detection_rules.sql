SELECT rule_id, row_id, rule_name, severity, event_time, user_name FROM rule_hits
