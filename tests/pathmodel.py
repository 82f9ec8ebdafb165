"""Plain-Python model of request-target normalization, used to cross-check the
Spark expressions row by row. It follows the rules stated in
``edgewatch.functions.urlpath`` step by step, with string operations only."""

from __future__ import annotations

import re

_HEX = "0123456789abcdefABCDEF"


def _bad_escape(s: str) -> bool:
    i = 0
    while i < len(s):
        if s[i] == "%":
            if len(s) < i + 3 or s[i + 1] not in _HEX or s[i + 2] not in _HEX:
                return True
            i += 3
        else:
            i += 1
    return False


def _decode(s: str) -> str:
    out = bytearray()
    i = 0
    while i < len(s):
        if s[i] == "%":
            out.append(int(s[i + 1 : i + 3], 16))
            i += 3
        else:
            out.extend(s[i].encode("utf-8"))
            i += 1
    return out.decode("utf-8", errors="replace")


def _valid_host(authority: str) -> bool:
    if "@" in authority:
        user, host = authority.rsplit("@", 1)
        if not re.fullmatch(r"[A-Za-z0-9\-._:~!$&'()*+,;=%@]*", user) or _bad_escape(user):
            return False
    else:
        host = authority
    if host.startswith("["):
        i = host.rfind("]")
        if i < 0:
            return False
        port = host[i + 1 :]
    elif ":" in host:
        port = host[host.rfind(":") :]
    else:
        port = ""
    if port and not re.fullmatch(r":[0-9]*", port):
        return False
    if _bad_escape(host):
        return False
    if re.search(r"%(?!25)[0-7][0-9A-Fa-f]", host):
        return False
    for ch in host:
        if ord(ch) < 0x80 and (ord(ch) <= 0x20 or ch in '\\^`{|}\x7f#/?@'):
            return False
    return True


def normalize(target: str) -> str:
    before, sep, frag = target.partition("#")
    if any(ord(c) < 0x20 or ord(c) == 0x7F for c in before):
        return target
    if sep and _bad_escape(frag):
        return target
    if before == "*":
        return "*"
    m = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*:", before)
    if before.startswith(":"):
        return target
    scheme = bool(m)
    rest = before[m.end() :] if m else before
    rest = rest.split("?", 1)[0]
    if not rest.startswith("/"):
        if scheme:
            return ""
        if ":" in rest.split("/", 1)[0]:
            return target
    path = rest
    if rest.startswith("//") and (scheme or not rest.startswith("///")):
        body = rest[2:]
        j = body.find("/")
        authority, path = (body, "") if j < 0 else (body[:j], body[j:])
        if not _valid_host(authority):
            return target
    if _bad_escape(path):
        return target
    return _decode(path)
