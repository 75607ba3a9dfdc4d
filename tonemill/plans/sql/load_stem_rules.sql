SELECT suffix, replacement, rule_count, line_no FROM rules
