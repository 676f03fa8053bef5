"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing, packing.

Operators select only the columns they need, so extra input columns cannot cause name collisions.
Nothing else in the library depends on this subpackage.
"""
