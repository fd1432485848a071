"""Preparing text for training language models: cleaning, near-copy removal, filtering and tokenising."""
