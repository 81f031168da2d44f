"""Generic DataFrame operators: cleaning, joins, aggregates, sequencing,
quality, schema checks, history, governance, graphs and models."""
