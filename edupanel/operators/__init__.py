"""DataFrame building blocks: de-duplication, panels, cohorts, profiles, ordering, models."""
