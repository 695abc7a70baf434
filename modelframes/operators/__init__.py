"""DataFrame transformations. They are independent of storage paths and work on any table with the required columns."""
