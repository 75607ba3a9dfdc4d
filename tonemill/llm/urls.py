"""SQL expressions for URL components. Each yields an empty string if the URL is null or has no ``://``."""

from string import ascii_lowercase, ascii_uppercase

from tonemill.functions.sql import literal

_URL_PARTS_PATTERN = literal(r"://([^/?#]*)([^?#]*)([^#]*)")


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def extract_host(url: str) -> str:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return lower_ascii(_extract_url_part(url, 1))


def path_of(url: str) -> str:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def reverse_host(host: str) -> str:
    """Lowercase a host and join its labels with commas in reverse order."""
    return f"array_join(reverse(split({lower_ascii(host)}, '[.]')), ',')"


def url_sort_key(url: str) -> str:
    """Build a SURT-style key that sorts a site together with its subdomains, e.g. ``org,example,www)/a?b``.

    The scheme and fragment are ignored.
    """
    reversed_host = reverse_host(_extract_url_part(url, 1))
    return f"IF(contains({url}, '://'), concat({reversed_host}, ')', {path_of(url)}, {_extract_url_part(url, 3)}), '')"


def _extract_url_part(url: str, group_index: int) -> str:
    return f"nvl(regexp_extract({url}, {_URL_PARTS_PATTERN}, {group_index}), '')"
