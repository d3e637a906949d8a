"""DataFrame-to-DataFrame transformations. Nothing in this package writes data."""
