"""Preparation of text and vector corpora for language-model training.

Each module holds one operator over whole tables; ``jobs`` applies them to a
folder of tables. Nothing outside this subpackage depends on it.
"""
