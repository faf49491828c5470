"""Generic DataFrame operators, parameterised by column name and independent of case data."""
