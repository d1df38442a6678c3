"""Training-data preparation for language models: filtering, deduplication, mixing, tokenizing and layout of text corpora."""
