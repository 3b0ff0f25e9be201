"""DataFrame transformations that depend on column names but not on where tables are stored."""
