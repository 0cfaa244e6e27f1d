"""DataFrame transformations for cleaning, geocoding and linking contract transactions."""
