SELECT * FROM {{process_rule_alerts}}
