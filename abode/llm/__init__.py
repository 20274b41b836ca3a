"""Operators of a training-data pipeline: filtering, de-duplication, mixing, formatting and packing of text."""
