"""Clinical cleaning rules and analyses, implemented as DataFrame transformations.

The transformations are storage-agnostic, so the same code runs on raw feeds, lake tables and streams.
"""
