"""Generic DataFrame transformations, parameterised by column name to work on any table."""
