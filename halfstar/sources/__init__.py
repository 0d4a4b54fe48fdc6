"""I/O for input tables, zip archives, text files, output tables and scratch space."""
