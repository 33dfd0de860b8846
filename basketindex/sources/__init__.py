"""Data sources and sinks: input tables, raw files, stored tables and work folders."""
