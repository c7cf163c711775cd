"""Text corpus preprocessing for language models. Nothing else in the library depends on this."""
