"""Data quality checks for the warehouse and incoming harvests."""
