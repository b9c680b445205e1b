"""Writers of stored tables: append, replace by key, full replace, delete."""
