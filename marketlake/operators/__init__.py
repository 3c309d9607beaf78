"""DataFrame -> DataFrame analytics and table-maintenance operators."""
