"""Readers, writers and feed normalisation for landed vendor data."""
