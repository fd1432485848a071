"""Readers and writers: raw tables, file-backed topics, the raw-log archive and statistics sinks."""
