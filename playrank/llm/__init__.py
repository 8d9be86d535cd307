"""Text preprocessing operators for language model training: scoring, filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""
