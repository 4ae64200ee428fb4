"""Sinks: scratch space, partitioned tables, versioned tables and the run log."""
