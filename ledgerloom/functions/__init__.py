"""Column expressions shared by batch and streaming jobs. They use only built-in Spark functions."""
