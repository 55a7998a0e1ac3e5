"""Column -> Column functions: cleaners, tokenisers, the split rule and windows."""
