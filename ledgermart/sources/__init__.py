"""Data sources and sinks: the warehouse, input files, exports and databases."""
