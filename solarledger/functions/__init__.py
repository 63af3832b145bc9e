"""Column-level helpers shared by the operators: parsing, rounding, calendar and join hints."""
