"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`.jobs` applies
them to the tables ``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels`` and ``conversations``.  Nothing outside this subpackage imports it.
"""
