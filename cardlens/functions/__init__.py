"""Code lists and Column-level rules, free of any table access."""
