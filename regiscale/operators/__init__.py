"""DataFrame transformations that process all countries, variables and scenarios at once."""
