"""Text preparation for language-model training: tokenising, filtering, deduplication, privacy."""
