"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations, or token
files): cleaning, deduplication, decontamination, language and quality scoring,
tokenization. ``jobs`` applies them to a folder of Parquet tables.
"""
