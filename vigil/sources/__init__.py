"""Sources: table loading, feed parsers and replay."""
