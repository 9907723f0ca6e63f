"""Dashboard reports and analyses of items, stock and customers."""
