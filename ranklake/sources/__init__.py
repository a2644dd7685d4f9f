"""Readers and writers for the zones of a lake, its catalog and its scratch space."""
