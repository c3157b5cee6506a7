"""DataFrame-to-DataFrame operators of the star load."""
