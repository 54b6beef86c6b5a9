"""DataFrame operators of the look-back analysis."""
