"""DataFrame -> DataFrame operators: careers, sales, name matching, trips, sequences,
run tracking and data-quality checks."""
