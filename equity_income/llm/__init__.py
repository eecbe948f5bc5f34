"""Preparation of training text: filters, joins, scoring, formatting and packing of documents."""
