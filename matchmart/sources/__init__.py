"""Reading and writing the raw tables, seed lists, landed files and saved API responses."""
