"""Readers and parsers: typed event tables and comma-separated event logs."""
