"""DataFrame-in, DataFrame-out operators, grouped into modules by task."""
