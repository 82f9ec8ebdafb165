"""Request target to decoded URL path, as a standard URL parser reads it.

Steps, all as Spark SQL expressions:

1. Cut at the first ``#`` (the fragment), then at the first ``?`` (the query).
2. Drop a leading ``scheme:`` (a letter, then letters, digits, ``+ - .``). With
   a scheme, a rest that does not start with ``/`` is opaque: the path is empty.
3. Drop a leading ``//authority`` up to the next ``/``; without a scheme a
   target starting with ``///`` is kept whole.
4. Percent-decode once; ``+`` stays ``+``; dot segments and case are kept;
   decoded bytes that are not UTF-8 become U+FFFD.

The parse fails, and the whole raw target (query included) is kept, on a ``%``
without two hex digits outside the query, a control character before ``#``, an
invalid host or port, a target starting with ``:``, or a colon in the first
segment of a scheme-less relative target. ``*`` stays ``*``.

The work is staged as successive projections so every intermediate value is
computed once per row and referenced by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
CONTROL_CHAR = r"[\x00-\x1f\x7f]"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# Characters a host may not hold (besides bad escapes).
HOST_BAD_CHAR = r"[\x00-\x20\\^`{|}\x7f#/?@]"
# Escapes that decode to ASCII are not allowed in a host, except %25.
HOST_BAD_ESCAPE = r"%(?!25)[0-7][0-9A-Fa-f]"
USERINFO_OK = r"^[A-Za-z0-9\-._:~!$&'()*+,;=%@]*$"
# Host with optional userinfo and port; group 1 userinfo, group 2 host, group 3 port part.
PORT_OK = r"^(?::[0-9]*)?$"


# An absolute path without escapes, perhaps with a query: its path is the text before
# the query. Most targets are of this kind, and none of the steps changes them.
PLAIN = r"^/(?!/)[\x20-\x7E&&[^#%?]]*(?:\?[^\x00-\x1F\x7F#]*)?\z"


def _c(name: str):
    return F.col(name)


def with_normalized_path(df: DataFrame, target: str = "target", out: str = "path") -> DataFrame:
    """Add column ``out``: the normalized path of column ``target``."""
    tmp = [
        "_u_hash", "_u_before", "_u_frag", "_u_scheme", "_u_after", "_u_rest", "_u_auth_flag",
        "_u_after2", "_u_slash2", "_u_authority", "_u_pathpart", "_u_host", "_u_user",
        "_u_fail_early", "_u_fail", "_u_opaque", "_u_decoded", "_u_plain", "_u_target",
    ]
    # The steps see a null for a plain target, so they cost nothing there.
    df = df.withColumn("_u_plain", _c(target).rlike(PLAIN))
    df = df.withColumn("_u_target", F.when(~_c("_u_plain"), _c(target)))
    t = _c("_u_target")
    df = df.withColumn("_u_hash", F.instr(t, "#"))
    df = df.withColumns({
        "_u_before": F.when(_c("_u_hash") > 0, F.substr(t, F.lit(1), _c("_u_hash") - 1)).otherwise(t),
        "_u_frag": F.when(_c("_u_hash") > 0, F.substr(t, _c("_u_hash") + 1)).otherwise(F.lit("")),
    })
    df = df.withColumn("_u_scheme", _c("_u_before").rlike(SCHEME))
    df = df.withColumn(
        "_u_after",
        F.when(_c("_u_scheme"), F.substr(_c("_u_before"), F.instr(_c("_u_before"), ":") + 1)).otherwise(
            _c("_u_before")
        ),
    )
    df = df.withColumn("_u_rest", F.substring_index(_c("_u_after"), "?", 1))
    rest = _c("_u_rest")
    df = df.withColumns({
        "_u_opaque": _c("_u_scheme") & ~rest.startswith("/"),
        "_u_auth_flag": rest.startswith("//") & (_c("_u_scheme") | ~rest.startswith("///")),
        "_u_after2": F.substr(rest, F.lit(3)),
    })
    df = df.withColumn("_u_slash2", F.instr(_c("_u_after2"), "/"))
    df = df.withColumns({
        "_u_authority": F.when(
            _c("_u_slash2") > 0, F.substr(_c("_u_after2"), F.lit(1), _c("_u_slash2") - 1)
        ).otherwise(_c("_u_after2")),
        "_u_pathpart": F.when(
            _c("_u_auth_flag"),
            F.when(_c("_u_slash2") > 0, F.substr(_c("_u_after2"), _c("_u_slash2"))).otherwise(F.lit("")),
        ).otherwise(rest),
    })
    # Host is the text after the last '@'; userinfo the text before it.
    df = df.withColumns({
        "_u_host": F.regexp_extract(_c("_u_authority"), r"^(?:.*@)?([^@]*)$", 1),
        "_u_user": F.regexp_extract(_c("_u_authority"), r"^(?:(.*)@)?[^@]*$", 1),
    })
    host = _c("_u_host")
    user = _c("_u_user")
    bracket_ok = host.rlike(r"^\[.*\](?::[0-9]*)?$")
    plain_ok = ~host.startswith("[") & F.regexp_extract(host, r"(:[^:]*)?$", 0).rlike(PORT_OK)
    authority_ok = (
        (bracket_ok | plain_ok)
        & ~host.rlike(HOST_BAD_CHAR)
        & ~host.rlike(BAD_ESCAPE)
        & ~host.rlike(HOST_BAD_ESCAPE)
        & ((user == "") | (user.rlike(USERINFO_OK) & ~user.rlike(BAD_ESCAPE)))
    )
    first_segment_colon = (
        ~_c("_u_scheme") & ~rest.startswith("/") & (F.instr(F.substring_index(rest, "/", 1), ":") > 0)
    )
    df = df.withColumns({
        "_u_fail_early": _c("_u_before").rlike(CONTROL_CHAR) | _c("_u_frag").rlike(BAD_ESCAPE),
        # An opaque rest (scheme, no leading slash) is not checked any further.
        "_u_fail": _c("_u_before").startswith(":")
        | first_segment_colon
        | (~_c("_u_opaque") & _c("_u_auth_flag") & ~authority_ok)
        | (~_c("_u_opaque") & _c("_u_pathpart").rlike(BAD_ESCAPE)),
        "_u_decoded": F.try_url_decode(F.regexp_replace(_c("_u_pathpart"), r"\+", "%2B")),
    })
    path = (
        F.when(_c("_u_plain"), F.substring_index(_c(target), "?", 1))
        .when(_c("_u_fail_early"), t)
        .when(_c("_u_before") == F.lit("*"), F.lit("*"))
        .when(_c("_u_fail"), t)
        .when(_c("_u_opaque"), F.lit(""))
        .when(_c("_u_decoded").isNull(), t)
        .otherwise(_c("_u_decoded"))
    )
    return df.withColumn(out, path).drop(*tmp)
