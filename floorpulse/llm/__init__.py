"""Text corpus preprocessing for language model training. Nothing else in the library depends on it.

All operators process texts without truncation, treat null text as an empty string, and return an
empty result for empty input.
"""
