"""Tokenization: token counting, encoding, sequence packing and record files."""
