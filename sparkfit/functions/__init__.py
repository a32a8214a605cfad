"""Column expressions: repeatable draws, straight lines, validity checks and normal forms."""
