"""Training-data operators for language models: cleaning, scoring, near-duplicate
detection, tokenising, packing and sharding of text tables.

Nothing else in the library imports this package.
"""
