"""Jobs: layer builds, report queries and the nightly refresh, composed from operators."""
