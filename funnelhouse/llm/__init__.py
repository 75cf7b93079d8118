"""Text preprocessing for language-model training: filtering, deduplication, packing and archiving.

Document tables have an integer `doc_id` and a string `text`; other columns are not modified.
No code outside this package imports it.
"""
