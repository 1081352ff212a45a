"""Relational operators over clean lines and the customer tables."""
