"""Reading the input tables and writing the dimension snapshot and the fact."""
