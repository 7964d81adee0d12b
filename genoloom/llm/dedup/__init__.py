"""Detection and removal of duplicate lines, near-duplicate documents and near-duplicate embeddings."""
