"""Text corpus preparation for language-model training: scoring, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise,
other columns pass through regardless of name, except that output columns overwrite input columns of the same name.
"""
