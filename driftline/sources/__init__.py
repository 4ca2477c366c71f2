"""Table sources and sinks: input directories, the store, and relational databases."""
