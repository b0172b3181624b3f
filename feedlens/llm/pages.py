"""Column expressions for parsing HTML and URLs. All return null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unclosed comment or script runs to the end of the page, as it does in a browser.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*>|&#?\w{1,10};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)""",
)
# Under a country-code TLD, these labels are part of the public suffix, as in example.co.uk.
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


def visible_text(html: Column | str) -> Column:
    """Replace each tag, comment, script, style and character reference with a space."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def primary_language(tag: Column | str) -> Column:
    """Extract the lowercase primary subtag of a language tag like ``pt-BR``, or null if invalid."""
    return _extract(F.lower(tag), r"^\s*([a-z]{2,3})(?:[-_\s]|$)")


def declared_language(html: Column | str) -> Column:
    """Extract the ``html`` element's language, falling back to a Content-Language ``meta`` tag."""
    return F.coalesce(
        *(
            primary_language(_extract(html, pattern))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def host(url: Column | str) -> Column:
    """Extract a URL's lowercase hostname without user info or port, or null if it has none."""
    return _extract(
        F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*\w)"
    )


def domain(host_name: Column | str) -> Column:
    """Extract the registrable domain of a hostname."""
    return F.coalesce(_extract(host_name, rf"(?:^|\.)({_DOMAIN_PATTERN})"), host_name)


def suffix(host_name: Column | str) -> Column:
    """Extract the top-level domain (last label) of a hostname."""
    return F.substring_index(host_name, ".", -1)


def _extract(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
