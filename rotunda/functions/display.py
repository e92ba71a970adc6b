"""Headings, fallback values and links for the dashboard. Output is plain text, never markup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotunda.functions.text import empty_to_null

# Placeholders that the dashboard shows for missing values.
NO_VALUE = "N/A"
NO_SUMMARY = "No summary available"
NO_COMMITTEES = "No committees listed"

MAP_URL_PREFIX = "https://www.google.com/maps?q="

# url_encode applies form encoding; these replacements convert it to URI component encoding.
_FORM_TO_URI_COMPONENT = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}


def or_fallback(text: Column | str, fallback: str = NO_VALUE) -> Column:
    """Return the text, or the fallback if the text is null or empty."""
    return F.coalesce(empty_to_null(text), F.lit(fallback))


def list_or_fallback(items: Column, fallback: str = NO_COMMITTEES) -> Column:
    """Return the array, or ``[fallback]`` if the array is null or empty."""
    return F.when(F.array_size(items) > 0, items).otherwise(F.array(F.lit(fallback)))


def format_bill_heading(number: Column | str, title: Column | str) -> Column:
    """Format a heading as ``AB1: Title``. A missing part is rendered as ``null``."""
    return F.format_string("%s: %s", number, title)


def email_url(email: Column | str) -> Column:
    """Build a ``mailto:`` link, or return null if the email is null or empty."""
    return F.concat(F.lit("mailto:"), empty_to_null(email))


def map_url(address: Column | str) -> Column:
    """Build a map search link, or return null if the address is null or empty."""
    encoded = F.url_encode(empty_to_null(address))
    for form_encoded, uri_encoded in _FORM_TO_URI_COMPONENT.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(uri_encoded))
    return F.concat(F.lit(MAP_URL_PREFIX), encoded)


def repair_image_url(url: Column, host: str) -> Column:
    """Rewrite a URL that contains the host, at any nesting depth, as a direct URL to that host."""
    direct_url = F.concat(
        F.lit(f"https://www.{host}"), F.substring_index(url, host, -1)
    )
    return F.when(url.contains(host), direct_url).otherwise(url)
