"""Generic DataFrame operators: relational, aggregates, windows, events, joins, modelling, quality, search."""
