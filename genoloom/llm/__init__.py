"""Text preprocessing for language-model training: filtering, deduplication, search, mixing and tokenization.

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces an empty result;
- a null id is a valid id and sorts last;
- an input column with the same name as an output column is overwritten, and no other column names are reserved.
"""
