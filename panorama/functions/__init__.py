"""Column expressions: strict parsing, white-space trimming, safe ratios and dates."""
