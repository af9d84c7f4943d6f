"""Jobs over a folder of tables: each reads what it needs, composes operators and returns a DataFrame."""
