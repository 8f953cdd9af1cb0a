"""Read-only analyses of reviews, facts and summaries."""
