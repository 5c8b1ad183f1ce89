"""Domain-independent DataFrame operators. All avoid sending a skewed key to a single task."""
