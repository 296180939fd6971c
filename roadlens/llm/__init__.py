"""Preparing text corpora for training: language, extraction, tokens, quality, duplicates, leaks.

Every module holds one operator with its own general interface; ``queries``
applies them to the stored tables ``documents``, ``pages``, ``benchmark`` and
``labels`` with production settings.
"""
