"""Data sources and sinks: exports, stored tables, topics and scratch space."""
