"""Text tokenization and file storage for token ids."""
