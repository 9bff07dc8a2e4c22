"""Migration planning: actions, mapping files, and their combined effect on each type."""
