"""DataFrame-to-DataFrame operators of the profile sync."""
