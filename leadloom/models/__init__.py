"""Models that impute missing directory values and support lead targeting."""
