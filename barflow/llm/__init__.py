"""Turn a text corpus into training data for language models.

The operators filter, label, deduplicate, redact, tokenize and pack documents, which are rows with
``doc_id`` and ``text`` columns. ``barflow.llm.jobs`` applies each operator to stored tables.
Nothing else in the library depends on this package.
"""
