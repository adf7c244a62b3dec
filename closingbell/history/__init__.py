"""History kept in the version logs but not in the marts: revisions, earlier states, gaps, name changes and splits."""
