"""Sources: paged API fetches, file exports and binary payloads."""
