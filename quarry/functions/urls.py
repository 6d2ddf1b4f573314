"""Subject and teacher of a course page URL.

A course URL looks like ``http://SUBJECT.SITE/TEACHER``.  It is usable when it
starts with a scheme (a letter, then letters, digits, ``+``, ``.`` or ``-``)
followed by ``://`` and its host contains a dot.  The host is the text after
``://`` and any ``user@`` part, up to the first ``/``, ``?``, ``#`` or ``:``.
The subject is the host up to its first dot; the teacher is everything after
the URL's last ``/``, query and fragment included, and empty after a trailing
slash.  Case and spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_HOST = _SCHEME + r"(?:[^/?#@]*@)?([^/?#:]*)"


def has_scheme(url: Column) -> Column:
    """True when the URL starts with a scheme and ``://``."""
    return F.coalesce(url.rlike(_SCHEME), F.lit(False))


def course_host(url: Column) -> Column:
    """Host of a URL with a scheme; empty when there is no scheme, which
    also fails the dot test below, so one regex pass serves both."""
    return F.regexp_extract(url, _HOST, 1)


def is_course_url(url: Column) -> Column:
    """True when the URL can be split into subject and teacher."""
    return F.coalesce(course_host(url).contains("."), F.lit(False))


def course_subject(url: Column) -> Column:
    """Host up to its first dot."""
    return F.substring_index(course_host(url), ".", 1)


def course_teacher(url: Column) -> Column:
    """Everything after the URL's last ``/``; empty after a trailing slash."""
    return F.substring_index(url, "/", -1)
