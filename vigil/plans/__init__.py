"""Jobs that chain operators and write their stored tables."""
