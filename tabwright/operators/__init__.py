"""Generic DataFrame operators, independent of storage paths and specific tables."""
