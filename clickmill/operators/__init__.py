"""DataFrame transformations. Operators are independent of storage paths and table names."""
