"""Models fitted to the stored reviews."""
