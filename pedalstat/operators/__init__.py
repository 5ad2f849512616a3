"""DataFrame-to-DataFrame operators of the trip studies."""
