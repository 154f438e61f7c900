"""Reading the landed feed and the dimension tables; writing and reading tables."""
