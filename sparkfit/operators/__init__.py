"""Table operators: consensus search, exact sampling, size-checked joins, versions, aggregates, rows."""
