"""Text corpus preprocessing for language-model training: filter, deduplicate, sanitise, tokenise.

Nothing else in the library depends on this package. See the README in this directory.
"""
