"""Iterative analyses of the citation and collaboration graphs. Each iteration is materialized as a table."""
