"""Column-level functions: time parsing, JSON documents, names."""
