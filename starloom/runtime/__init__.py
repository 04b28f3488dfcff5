"""What every job needs from its surroundings: a session, settings, shared storage and threads."""
