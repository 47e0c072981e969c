"""Text corpus preparation for language models: filter, deduplicate, score, mix, format, search and tokenize.

Document DataFrames have ``doc_id`` and ``text``; vector DataFrames have ``vec_id`` and ``embedding``. Operators read
only the columns they specify, so extra columns may have any name. Nothing else in the library depends on this package.
"""
