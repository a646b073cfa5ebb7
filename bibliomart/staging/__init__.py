"""Clean and flatten raw records into entities, and compute the resulting row changes."""
