"""Keyword search over the product titles of sales."""
