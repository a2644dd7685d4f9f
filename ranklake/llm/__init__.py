"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and search.

Nothing else in the library depends on this subpackage.
"""
