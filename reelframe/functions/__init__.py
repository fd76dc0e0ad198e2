"""Column expressions: cleaning, category bands and exact arithmetic."""
