"""Generic DataFrame operators, independent of the shop and marketing tables."""
