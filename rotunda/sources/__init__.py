"""Input schemas and the parsers that turn raw responses into rows."""
