"""Data sources and sinks: input tables, CSV exports, output folders and the run registry."""
