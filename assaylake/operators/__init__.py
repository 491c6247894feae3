"""DataFrame transformations that are independent of the lake's directory layout."""
