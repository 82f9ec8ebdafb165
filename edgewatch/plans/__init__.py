"""Plans: table-level jobs that compose operators, read sources and write sinks."""
