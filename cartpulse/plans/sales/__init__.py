"""The denormalized sales table (orders, lines and buyers) and buyer analytics."""
