"""Generic DataFrame operators: keys, size-checked broadcasts, star joins, check reports."""
