"""Tokenise texts, store token ids and locate documents in token files."""
