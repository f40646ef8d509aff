"""Whole-network plans: loading source tables as a network and reading it back."""
