"""Column expressions: time parsing, hour features, encodings and statistical helpers."""
