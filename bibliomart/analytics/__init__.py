"""Analytical queries over the warehouse's works, concepts, authors, institutions and citations."""
