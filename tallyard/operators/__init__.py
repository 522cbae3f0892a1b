"""Reusable DataFrame operators. Each tolerates skew where one key holds a third of all rows."""
