"""DataFrame -> DataFrame operators, grouped by modelling family."""
