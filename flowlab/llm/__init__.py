"""Operators for preparing language-model training text: scoring, filtering, deduplication,
mixing, sharding and compact token files. Each module holds one operator and its job over
the ``documents``, ``pages`` or ``embeddings`` table."""
