"""Preparing text collections for language-model training.

Each module is one operator on whole texts: quality rules, near- and exact-duplicate removal,
personal data, benchmark leaks, language, tokens and web archives. Nothing outside this
subpackage depends on it.
"""
