"""Column expressions that take URLs apart.

Two sets of URL rules are supported, and both are written only with built-in
Spark expressions so that they run inside whole-stage code generation:

* ``raw`` rules: the generic URI pattern with every slash before the host
  optional. Host and path keep their case and any credentials or port; the
  query is the text after the first ``?`` before the fragment.
* ``std`` rules: the behaviour of the classic Python 2 ``urlparse`` module.
  The host is lower-cased and loses credentials, port and IPv6 brackets; the
  path loses the query, the fragment and, for the schemes listed in
  :data:`PARAM_SCHEMES`, any ``;params`` after its last slash.

Every function takes a ``url`` column (or name) and returns a Column, so the
same expressions can be used in ``select``, ``filter`` or ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemes whose last path segment may carry ";params" that the std rules cut
# off (the empty string is a URL without a scheme).
PARAM_SCHEMES = (
    "", "ftp", "hdl", "prospero", "http", "imap", "https", "shttp",
    "rtsp", "rtspu", "sip", "sips", "mms", "sftp", "tel",
)

_SCHEME_RE = r"^([A-Za-z0-9+.-]+):"
_NETLOC_RE = r"^(?:[A-Za-z0-9+.-]+:)?//([^/?#]*)"
_HOSTED_RE = r"^(?:[A-Za-z0-9+.-]+:)?//[^/?#]*[^/?#@](?:[/?#]|\z)"
_PORT_ONLY_RE = r"^[^:]+:[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_fragment(url) -> Column:
    """The URL up to its first ``#``."""
    return F.substring_index(_col(url), "#", 1)


def url_head(url) -> Column:
    """The URL up to its first ``#`` and then its first ``?``."""
    return F.substring_index(before_fragment(url), "?", 1)


# ---------------------------------------------------------------- raw rules

def raw_query(url) -> Column:
    """Text after the first ``?`` before the fragment; ``''`` for a bare
    ``?`` and NULL when there is no ``?`` before the first ``#``."""
    base = before_fragment(url)
    at = F.instr(base, "?")
    return F.when(at > 0, base.substr(at + 1, F.length(base)))


def raw_page(url) -> Column:
    """Host and path with nothing between them: the URL head without its
    scheme and up to two following slashes."""
    return F.regexp_replace(url_head(url), r"^([^:/]+:)?/{0,2}", "")


def raw_host(url) -> Column:
    """Raw host: the page text up to its first ``/``; never NULL for a
    non-NULL URL and kept exactly as written."""
    return F.substring_index(raw_page(url), "/", 1)


def raw_path(url) -> Column:
    """Raw path: the page text from its first ``/`` on (``''`` if none)."""
    page = raw_page(url)
    return page.substr(F.length(F.substring_index(page, "/", 1)) + 1, F.length(page) + 1)


def slashed(path) -> Column:
    """The path with a ``/`` appended unless it already ends in one."""
    p = _col(path)
    return F.when(p.endswith("/"), p).otherwise(F.concat(p, F.lit("/")))


# ---------------------------------------------------------------- std rules

def url_scheme(url, head=None) -> Column:
    """Lower-cased scheme, ``''`` when there is none. A URL that is only
    ``text:digits`` has no scheme unless it starts with ``http:``.
    ``head`` may pass a precomputed :func:`url_head`."""
    u = _col(url)
    port_only = (~u.startswith("http:")) & u.rlike(_PORT_ONLY_RE)
    return F.when(port_only, F.lit("")).otherwise(
        F.lower(F.regexp_extract(url_head(u) if head is None else head, _SCHEME_RE, 1)))


def authority(url) -> Column:
    """The network location after a leading ``//`` (optionally after the
    scheme) up to the next ``/``, ``?`` or ``#``; ``''`` when absent."""
    return F.regexp_extract(_col(url), _NETLOC_RE, 1)


def std_unreadable(url) -> Column:
    """True for rows the std rules cannot read: a NULL URL, or an authority
    with one of ``[`` and ``]`` but not the other."""
    u, net = _col(url), authority(url)
    # Few URLs hold a bracket at all; only theirs are taken apart.
    return u.isNull() | ((u.contains("[") | u.contains("]")) & (net.contains("[") != net.contains("]")))


def has_std_host(url) -> Column:
    """Whether :func:`std_host` is not NULL: the authority is more than credentials."""
    return _col(url).rlike(_HOSTED_RE)


def host_of_authority(net) -> Column:
    """Std host from an authority: the text after its last ``@``, then
    inside brackets or before the first ``:``, lower-cased; NULL if empty."""
    hostport = F.substring_index(_col(net), "@", -1)
    bracketed = hostport.contains("[") & hostport.contains("]")
    return F.lower(
        F.when(bracketed, F.substring_index(hostport, "]", 1).substr(F.lit(2), F.length(hostport)))
        .when(hostport != "", F.substring_index(hostport, ":", 1)))


def std_host(url) -> Column:
    """Std host: authority after its last ``@``, then the text inside
    brackets or before the first ``:``, lower-cased; NULL if nothing is
    left."""
    return host_of_authority(authority(url))


def url_port(url) -> Column:
    """Explicit port of the authority as an int: the digits after the last
    ``:`` of the authority (credentials removed), NULL if not 1-5 digits."""
    hostport = F.substring_index(authority(url), "@", -1)
    tail = F.substring_index(hostport, ":", -1)
    has = F.instr(hostport, ":") > 0
    return F.when(has & tail.rlike(r"^[0-9]{1,5}\z"), tail.cast("int"))


def path_after_scheme(head, scheme) -> Column:
    """The head without its scheme and authority."""
    h, sc = _col(head), _col(scheme)
    rest = F.when(sc == "", h).otherwise(h.substr(F.length(sc) + 2, F.length(h) + 1))
    return F.regexp_replace(rest, r"^//[^/]*", "")


def cut_params(full, scheme) -> Column:
    """Remove ``;params`` after the last ``/`` for the schemes that have them."""
    f = _col(full)
    return F.when(_col(scheme).isin(*PARAM_SCHEMES), F.regexp_replace(f, r";[^/]*\z", "")).otherwise(f)


def std_path(url) -> Column:
    """Std path: no scheme, authority, query or fragment; for the schemes in
    :data:`PARAM_SCHEMES` also no ``;params`` after the last ``/``."""
    u = _col(url)
    head = url_head(u)
    scheme = url_scheme(u, head)
    return cut_params(path_after_scheme(head, scheme), scheme)


def stripped(path) -> Column:
    """The path with every trailing ``/`` removed."""
    return F.rtrim(_col(path), F.lit("/"))


def path_depth(path) -> Column:
    """Number of non-empty segments of a path split at every ``/``."""
    return F.size(F.filter(F.split(_col(path), "/"), lambda s: s != "")).cast("int")
