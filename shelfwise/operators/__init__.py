"""DataFrame-to-DataFrame operators: preparation, sharding, models, run store and analytics."""
