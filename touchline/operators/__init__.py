"""DataFrame-to-DataFrame transformations. They do not read input directories or write reports."""
