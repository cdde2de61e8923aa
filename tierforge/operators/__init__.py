"""Generic DataFrame transformations that work with any keys, columns and vocabularies."""
