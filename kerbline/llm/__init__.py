"""Prepare text for training language models: extract, filter, deduplicate, tokenize and pack it.

The rest of the library does not depend on this package.
"""
