"""DataFrame operators: relational helpers, ids, integrity rules, table maintenance."""
