"""Approximate queries using bounded-size sketches, for when exact ones would shuffle every key."""
