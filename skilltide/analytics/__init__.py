"""Reports over postings and sightings, either computed on the fly or read from a warehouse."""
