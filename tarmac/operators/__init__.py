"""DataFrame operators: quality rules, change capture, access audit, graph search."""
