"""Preparing a text corpus for language-model training: filters, deduplication, mixing and token files."""
