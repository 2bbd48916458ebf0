"""Preparing text corpora for language-model training: licences, language, quality,
near copies, personal data, benchmark leaks, source mixing, page text and token files.

Nothing outside this package imports it, so a deployment without it still works.
"""
