"""LLM training data preparation: filter, deduplicate, decontaminate, redact, format and mix.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read no other
columns unless documented, and those that return documents pass extra columns through unchanged, regardless of name.
Rows with the same id are assumed to be exact duplicates.
"""
