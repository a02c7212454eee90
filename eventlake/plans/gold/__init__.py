"""Bronze-to-Gold jobs that build canonical, entity-resolved tables and their histories."""
