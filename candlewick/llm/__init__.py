"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and output.

Operators read only the columns they document, so extra columns are safe regardless of their names.
Operators that compare documents require ids, and handle null and duplicate ids as in ``corpus.deduplicate_by_key``.
"""
