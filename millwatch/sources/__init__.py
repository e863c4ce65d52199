"""Data sources and sinks: input tables, streams, append logs and versioned tables."""
