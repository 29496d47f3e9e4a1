"""Operators for preparing text corpora: tokens, packing, scoring, search and de-duplication."""
