"""DataFrame transformations that process any number of months at once."""
