"""The warehouse's business rules as storage-independent DataFrame transformations."""
