"""Expressions over HTTP hosts used by the whitelist jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_port(host) -> Column:
    """Host text before its first ``:`` (the whole host when there is none)."""
    return F.substring_index(_col(host), ":", 1)


def label_count(host) -> Column:
    """Number of ``.``-separated labels of the host as sent, port included."""
    return F.size(F.split(_col(host), r"\.", -1))


def suffix_key(host, depth: int) -> Column:
    """Whitelist key of a host at ``depth`` labels.

    The labels are measured on the host as sent (port included) and the key is cut from
    the host without its port: the last L characters, where L is the summed length of the
    last ``depth`` labels plus ``depth``, so the key starts with the dot that precedes those
    labels. A shorter host is returned whole; a host with fewer labels gives NULL.
    Example: ``www.a.test`` gives ``.a.test`` at depth 2 and ``www.a.test`` at depth 3.
    """
    h = _col(host)
    labels = F.split(h, r"\.", -1)
    n = F.size(labels)
    length = F.lit(depth)
    for i in range(1, depth + 1):
        length = length + F.length(F.try_element_at(labels, F.lit(-i)))
    name = strip_port(h)
    key = F.substring(name, -length, length)
    # substring with a negative start longer than the string returns a prefix; take the
    # whole name in that case, as the key is "all of it if shorter".
    key = F.when(F.length(name) <= length, name).otherwise(key)
    return F.when(n >= F.lit(depth), key)


def request_line(dstip, host, url) -> Column:
    """Output line of the whitelist job: dstip TAB host TAB http://host+url (NULL if a part is NULL)."""
    return F.concat(_col(dstip), F.lit("\t"), _col(host), F.lit("\thttp://"), _col(host), _col(url))


def request_url(host, path) -> Column:
    """``http://`` + host + path, NULL when either is NULL."""
    return F.concat(F.lit("http://"), _col(host), _col(path))


def normalized_host(host) -> Column:
    """Host without its port, lower-cased, for the normalized whitelist match."""
    return F.lower(strip_port(host))


def normalized_entry(domain) -> Column:
    """Whitelist entry lower-cased with one leading dot removed."""
    d = F.lower(_col(domain))
    return F.when(d.startswith("."), F.substring(d, 2, 1 << 30)).otherwise(d)
