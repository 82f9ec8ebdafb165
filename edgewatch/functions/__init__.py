"""Column-level building blocks: line patterns, URL paths, IP bits, threat rules."""
