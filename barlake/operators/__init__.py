"""DataFrame-to-DataFrame transformations of the bar lake."""
