"""Models that suggest labels, new fields and new skills missed by the manually maintained rules."""
