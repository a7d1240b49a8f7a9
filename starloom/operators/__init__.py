"""DataFrame-to-DataFrame operators the warehouse jobs are composed of."""
