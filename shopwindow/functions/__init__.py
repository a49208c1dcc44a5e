"""Column expressions shared by the reports: exact rounding, display text, calendars, text."""
