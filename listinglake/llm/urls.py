"""Parts and normal forms of URLs, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglake.llm.expressions import ascii_lower, let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_USERINFO_OR_DEFAULT_PORT = r"(?s)^.*@|:(?:80|443)?\z"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return _url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """The URL without scheme, user, usual port and fragment; null if it has no host."""
    return F.when(
        url_host(url) != "",
        F.concat(_normalize_host(url), _path_or_root(url), _url_part(url, 3)),
    )


def surt_key(url: Column) -> Column:
    """A sort key that keeps a domain together: ``org,example,blog)/page?a=1&b=2``.

    Besides what ``url_identity`` drops, it ignores ``www.``, case and the order of parameters. It
    has no blanks. A text without host is its own key, and null or empty is ``-``.
    """
    site = F.regexp_replace(_normalize_host(url), r"^www\d*\.|:\d+\z", "")
    labels = F.array_join(F.reverse(F.split(site, r"\.")), ",")
    port = F.regexp_extract(_normalize_host(url), r":\d+\z", 0)
    parameters = F.sort_array(
        F.split(F.lower(F.substr(_url_part(url, 3), F.lit(2))), "&")
    )
    query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    key = F.concat_ws(
        "?", F.concat(labels, port, F.lit(")"), _path_or_root(url)), query
    )
    key = F.when(url_host(url) != "", key).when(url != "", url).otherwise("-")
    return F.regexp_replace(F.lower(key), r"[\x00-\x20]", "%20")


def resolve_link(base: Column, link: Column) -> Column:
    """The absolute URL that ``link`` means on the page at ``base``; null for an empty link."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    path = F.regexp_extract(link, "^[^?#]*", 0)
    rest = F.substr(link, F.length(path) + 1)
    folder = F.regexp_extract(_path_or_root(base), "(?s)^.*/", 0)
    rooted = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    return (
        F.when((link == "") | link.startswith("#"), None)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(path == "", F.concat(origin, url_path(base), rest))
        .otherwise(F.concat(origin, _remove_dot_segments(rooted), rest))
    )


def _url_part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, number), F.lit(""))


def _normalize_host(url: Column) -> Column:
    return F.regexp_replace(url_host(url), _USERINFO_OR_DEFAULT_PORT, "")


def _path_or_root(url: Column) -> Column:
    return let(url_path(url), lambda path: F.when(path == "", "/").otherwise(path))


def _remove_dot_segments(path: Column) -> Column:
    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", kept)
            .otherwise(F.array_append(kept, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), step), "/"
    )
