"""Jobs: each reads the input tables, runs the operators and writes or returns results."""
