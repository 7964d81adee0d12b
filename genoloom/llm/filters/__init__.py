"""Classifiers for filtering low-quality text, toxic text and leaked secrets out of a corpus."""
