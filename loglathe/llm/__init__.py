"""Prepare text corpora for LLM training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame with `doc_id` and `text`. Those that return input rows pass all other
columns through regardless of name, except that an output column replaces one with the same name.
Nothing else in the library depends on this subpackage.
"""
