"""DataFrame transformations for the catalogue's business rules, and their shared utilities."""
