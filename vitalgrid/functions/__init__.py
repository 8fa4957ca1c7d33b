"""Column expressions: record fields, cause matching, recodes, keys and rates."""
