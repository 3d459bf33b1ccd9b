"""Data sources and sinks: tables, text feeds, the message topic and job outputs."""
