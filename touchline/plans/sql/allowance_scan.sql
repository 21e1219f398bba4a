SELECT * FROM rule_allowances
