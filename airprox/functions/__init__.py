"""Column expressions shared by the operators: geometry, time and text."""
