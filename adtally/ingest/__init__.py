"""Load reports into the warehouse and maintain its tables."""
