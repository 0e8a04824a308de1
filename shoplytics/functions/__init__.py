"""Column expressions shared by the jobs: time parsing, id parsing, hashing and line splitting."""
