"""Word-level language identification, aggregated to documents."""
