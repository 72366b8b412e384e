"""Column expressions shared by the jobs, and small per-row helpers."""
