"""Operators that prepare text for LLM training. The rest of the library does not depend on them."""
