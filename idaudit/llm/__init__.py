"""Preparing text for language-model training: cleaning, deduplicating, mixing and packing documents.

Nothing else in the library depends on this subpackage.
"""
