"""Column expressions: calendar features, strict parsing, error metrics and series windows."""
