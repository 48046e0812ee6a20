"""The six warehouse models, implemented as plain DataFrame transformations."""
