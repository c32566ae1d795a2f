"""Column-level functions: text cleaning, publication dates, URLs."""
