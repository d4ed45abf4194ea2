"""Parse, validate and deduplicate raw text records into one typed row per key."""
