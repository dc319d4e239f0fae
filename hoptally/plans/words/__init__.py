"""Words: numbering, sampling and tokenizing lines of text, and ranking their words."""
