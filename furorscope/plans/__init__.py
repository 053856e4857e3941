"""Jobs that tie the operators to stored tables."""
