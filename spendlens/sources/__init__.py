"""I/O for export files, the provider's service, stored tables and CSV downloads."""
