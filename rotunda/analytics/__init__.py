"""Analytics over the archive of closed legislative sessions.

Every ``bills`` parameter expects the output of ``sources.archive.current_bills``.
If that is built with other keywords, "climate" refers to their topic throughout this package.
"""
