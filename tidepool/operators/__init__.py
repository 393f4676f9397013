"""DataFrame -> DataFrame operators: counting, ordering, lookups, pairs, graph components."""
