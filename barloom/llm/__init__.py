"""Text corpus preparation for language model training: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package. Column names that start with an underscore are reserved.
"""
