"""Refresh plans: the fixed order in which layers are built and stored."""
