"""Column expressions shared by the operators: rules, rates, statuses, parsing."""
