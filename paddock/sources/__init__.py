"""Where feeds come from: declared feed schemas and readers for delivered files and tables."""
