"""Operators that clean, compare, encode and pack text for language-model training."""
