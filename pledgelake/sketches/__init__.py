"""Approximations using mergeable sketches, where an exact result would shuffle every row."""
