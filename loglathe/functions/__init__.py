"""Column expressions for log parsing, time handling, regex search and string manipulation."""
