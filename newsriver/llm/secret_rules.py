"""Patterns of secrets that end up in texts: passwords, access keys and tokens of common services."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A match counts if its ``group`` has at least ``least`` characters.  Shorter matches still use up their text."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The general kinds: assigned values, cloud access keys, and long hexadecimal numbers.
GENERAL = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Published formats of single services and standards.
SERVICES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"(?i)bearer +[A-Za-z0-9._~+/-]{20,}"),
    Rule("url_login", r"://[^/\s:@]++:[^/\s:@]++@"),
]
RULES = GENERAL + SERVICES
