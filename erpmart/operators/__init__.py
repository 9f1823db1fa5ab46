"""DataFrame-to-DataFrame operators for every layer of the warehouse."""
