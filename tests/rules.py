"""Plain-Python statements of the rules, used as brute-force checks."""

import re
from urllib.parse import unquote

LABELS = ["F:18-24", "F:25-34", "F:35-44", "F:45-54", "F:>=55",
          "M:18-24", "M:25-34", "M:35-44", "M:45-54", "M:>=55"]


def domain(url):
    if url is None:
        return None
    s = re.sub(r"(https*://)+", "http://", url)
    s = unquote(s.strip())
    m = re.match(r"https?:", s, re.I | re.A)
    if not m:
        return None
    rest = s[m.end():]
    if rest.startswith("//"):
        rest = rest[2:]
        cut = [i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0]
        auth = rest[:min(cut)] if cut else rest
    else:
        auth = ""
    if ("[" in auth) != ("]" in auth):
        return None
    if auth.startswith("www."):
        auth = auth[4:]
    return auth.strip()


def tokens(visits):
    if visits is None:
        return []
    out = []
    for v in visits:
        d = domain(None if v is None else v["url"])
        out.append("/invalid" if d is None else d)
    return out


def is_json_object(text):
    import json
    if text is None:
        return False
    if isinstance(text, (bytes, bytearray)):
        try:
            text = bytes(text).decode("utf-8")
        except UnicodeDecodeError:
            return False
    try:
        value = json.loads(text)
    except ValueError:
        return False
    return isinstance(value, dict) and text.strip(" \t\n\r").startswith("{")
