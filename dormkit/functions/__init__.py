"""Column expressions shared by the reports and the loaders."""
