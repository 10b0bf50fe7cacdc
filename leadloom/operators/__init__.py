"""DataFrame transformations that make up the lead selection pipeline."""
