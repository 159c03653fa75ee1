"""Jobs and queries that read the input tables and run the operators."""
