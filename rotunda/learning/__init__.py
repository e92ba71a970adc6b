"""Models trained on the archive and the organization's positions."""
