"""Column expressions shared by the jobs: id rules, kickoffs, stat text, rounding."""
