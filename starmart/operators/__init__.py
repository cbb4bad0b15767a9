"""Generic DataFrame operators, independent of the hotel domain."""
