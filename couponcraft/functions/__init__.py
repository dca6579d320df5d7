"""Column expressions shared by the feature jobs: terms, calendar, labels."""
