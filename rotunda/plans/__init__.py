"""The daily refresh pipeline, from landed responses to dashboard reports and downstream outputs."""
