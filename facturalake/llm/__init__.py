"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents, pages or vectors; ``jobs``
applies them to a folder of tables.
"""
