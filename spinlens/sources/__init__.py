"""Reading extracts, validating and publishing them, and writing marts."""
