"""URL pieces by plain text cuts.

These are cuts, not a parser: a port stays in the host, case is kept,
fragments stay and nothing is percent-decoded. `parse_url` is not a
substitute (it keeps the leading slash and finds no host without a scheme).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes removed before cutting out the host or the path.
HOST_PREFIXES = ("android-app://", "http://", "https://")
PATH_PREFIXES = ("http://", "https://")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _strip(col: Column, prefixes: tuple[str, ...]) -> Column:
    for p in prefixes:
        col = F.replace(col, F.lit(p), F.lit(""))
    return col


def url_host(col: Column | str) -> Column:
    """Text before the first '/' and then before the first '?', once every
    scheme prefix is removed."""
    s = _strip(_c(col), HOST_PREFIXES)
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(col: Column | str) -> Column:
    """Path without its leading slash or query string.

    After the first '/', up to the next '?'. With no '/' but a '?', the empty
    string; with neither, the whole remaining text (a bare host).
    """
    s = _strip(_c(col), PATH_PREFIXES)
    slash = F.instr(s, "/")
    after_slash = F.split_part(F.substring(s, slash + 1, 1 << 30), F.lit("?"), F.lit(1))
    return F.when(slash > 0, after_slash).when(F.instr(s, "?") > 0, F.lit("")).otherwise(s)


def url_parameter(col: Column | str, name: str) -> Column:
    """Value after the first `name=`, up to the next '&' or `name=`; NULL when
    absent or empty. The match is plain text, so `name=` also matches at the
    end of a longer parameter name."""
    token = f"{name}="
    value = F.split_part(F.split_part(_c(col), F.lit(token), F.lit(2)), F.lit("&"), F.lit(1))
    return F.nullif(value, F.lit(""))
