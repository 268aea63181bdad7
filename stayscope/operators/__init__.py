"""DataFrame-to-DataFrame transformations. None of them reads inputs or publishes results."""
