"""Column expressions: splitting, trimming, strict number and time parsing."""
