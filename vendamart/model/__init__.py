"""Table definitions for every layer: types, keys, defaults and comments."""
