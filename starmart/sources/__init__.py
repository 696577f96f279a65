"""Reading and writing tables, delivered CSV files and relational databases."""
