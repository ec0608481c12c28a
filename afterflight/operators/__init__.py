"""DataFrame transformations for campaign analysis."""
