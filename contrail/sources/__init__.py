"""Sources: input tables, the landing tree, archives and the landing schema."""
