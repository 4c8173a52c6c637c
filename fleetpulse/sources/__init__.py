"""Table schemas, loading, raw-file reading and validation, export and the
warehouse folder layout."""
