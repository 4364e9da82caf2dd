"""Jobs: each reads named tables from a folder and chains operators."""
