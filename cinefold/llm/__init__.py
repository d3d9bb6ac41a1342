"""Operators that prepare a text corpus for training a language model.

They cover filtering (toxicity, licenses, URLs, benchmark contamination), deduplication (lines,
substrings, SimHash, embeddings), packing and sharding of rows with ``doc_id`` and ``text``.
``queries`` applies each to the tables in a folder. Nothing else in cinefold imports this package.
"""
