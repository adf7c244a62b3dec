"""Parse landed pages and quote downloads into raw table rows."""
