"""Traffic and editing reports, implemented as DataFrame transformations."""
