"""Column expressions shared by the operators: measures, display formats, source rules."""
