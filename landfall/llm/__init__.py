"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and token file export.

Every operator first selects only the columns it needs, so extra columns are ignored regardless of their names.
See README.md in this directory.
"""
