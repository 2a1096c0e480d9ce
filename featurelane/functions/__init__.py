"""Column expressions shared by the operators: JSON, time and number handling."""
