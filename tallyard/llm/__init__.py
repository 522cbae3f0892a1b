"""Operators that turn raw text and web pages into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` (for pages: ``page_id``, ``url`` and
``html``) and ignores all other columns, regardless of name. The ``drop_*`` functions return the
retained rows with all columns unchanged. Nothing outside this package depends on it.
"""
