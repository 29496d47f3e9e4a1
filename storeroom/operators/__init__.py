"""Reusable DataFrame operators: windows, integrity checks, ids, sampling, joins and text codecs."""
