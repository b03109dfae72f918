"""Column-to-Column helpers. Each is a native Spark expression, so it runs in
whole-stage codegen with no Python worker involved."""
