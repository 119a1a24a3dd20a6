"""Column expressions shared by the jobs, built only from Spark SQL functions."""
