"""I/O for input tables, landing folders, persisted tables and scratch space."""
