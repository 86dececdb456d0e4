"""Preparation of training text on Spark: filters, de-duplication, extraction, tokenising and packing."""
