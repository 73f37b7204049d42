"""Data lake storage: the raw, refined and consumption zones, their manifests, and incremental loads."""
