"""Training corpus preparation: filtering, deduplication, tokenisation, packing and sharding.

Nothing else in the library imports this subpackage. See the README in this directory.
"""
