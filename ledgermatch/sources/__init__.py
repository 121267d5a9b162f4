"""Landed tables, source normalisers and the transaction store."""
