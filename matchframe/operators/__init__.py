"""Table-in, table-out jobs over parsed payloads and stored tables."""
