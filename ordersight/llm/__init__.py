"""Operators that prepare documents, pages, conversations and vectors as language-model training data."""
