"""Generic DataFrame operators: filters, constraints, merges, identifiers."""
