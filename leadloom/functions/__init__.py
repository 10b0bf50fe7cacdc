"""Column expressions for text cleaning, fuzzy matching and distances."""
