"""End-to-end jobs over a data folder: they read the landing and stored
tables, run the operators and write their results."""
