"""DataFrame transformations for the curation pipeline, and the general-purpose operators they share."""
