"""Operators for preparing training data: extraction, filtering, deduplication, mixing, packing and sharding.

Each module holds one operator with a general interface and a thin job over the
stored tables of a data folder. Nothing else in the library depends on this package.
"""
