"""Column expressions shared by the operators: key forms, scopes and periods."""
