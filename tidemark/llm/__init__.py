"""Corpus preparation: filters, de-duplication, search, mixing and packing of training text."""
