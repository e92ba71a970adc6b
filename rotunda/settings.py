"""Deployment settings: topic keywords and input handling options for the refresh."""

from dataclasses import dataclass

# A bill is climate-related if its title or description contains one of these keywords.
CLIMATE_KEYWORDS = (
    "climate",
    "environment",
    "emission",
    "energy",
    "pollution",
    "greenhouse",
    "decarbonization",
    "zero-emission",
    "sustainability",
)

# Case-insensitive regex for the same topic. It matches only at the start of a word.
CLIMATE_PATTERN = (
    "(?i)(^|[^a-z])(climate|environment|emission|energy|pollution|greenhouse[ -]gas|(de)?carbon"
    "|sustainab(le|ility)|solar)"
)

# Keywords for each policy topic compared in reports.
TOPICS = {
    "climate": CLIMATE_KEYWORDS,
    "housing": ("housing", "rental", "tenant", "shelter"),
    "education": ("school", "teacher", "pupil", "campus"),
    "health": ("clinic", "nurse", "pharmacy", "hospice"),
}

# The lower chamber's web host, whose image URLs arrive nested inside other URLs.
IMAGE_HOST = "assembly.example.org"

TOP_SPONSORS_LIMIT = 10


@dataclass(frozen=True)
class RefreshSettings:
    """Parameters of the daily refresh.

    By default, a malformed sponsorship drops the rest of its batch and a malformed seat drops the
    rest of its chamber. With ``skip_malformed``, the malformed row is quarantined and later rows
    are kept. If set, ``pattern`` is a Java regular expression that overrides ``keywords``.
    """

    keywords: tuple[str, ...] = CLIMATE_KEYWORDS
    image_host: str = IMAGE_HOST
    top_sponsors: int = TOP_SPONSORS_LIMIT
    skip_malformed: bool = False
    pattern: str | None = None
