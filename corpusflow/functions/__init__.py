"""Column-level building blocks: patterns, text rules and word lists."""
