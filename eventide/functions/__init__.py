"""Column expressions shared by the jobs: money, time, geography, messages."""
