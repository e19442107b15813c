"""Load planning: the apps, destination tables and date ranges for a run."""
