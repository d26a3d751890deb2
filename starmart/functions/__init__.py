"""Column expressions shared by loads and reports."""
