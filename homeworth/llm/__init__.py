"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library depends on them.
"""
