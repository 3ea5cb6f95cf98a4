"""Column expressions shared by the jobs: text splitting, vector arithmetic,
repeatable random draws and distribution tails."""
