"""Table schemas and readers and writers for CSV, phrase lists and the result store."""
