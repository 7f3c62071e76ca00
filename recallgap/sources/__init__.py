"""I/O for tables, the table store, dump files, API responses and exports."""
