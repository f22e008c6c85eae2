"""Column functions that read the feeds' text fields."""
